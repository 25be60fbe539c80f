"""``DataFrame -> DataFrame`` operators for words, links, pages with both, and time-based data."""
