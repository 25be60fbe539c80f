"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Texts that do not contain ``keyword`` are skipped.

    A match is reported if capture group ``group`` has at least ``min_length`` characters. A
    rejected match still consumes its span of the text.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier derived from the rule's fields, so editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic credentials: assignments, access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----)?",
        "PRIVATE KEY",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*", "Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s/:@]{1,64}:[^\s/@]{3,128}(?=@)", "://"),
)

RULES = BASE_RULES + FORMAT_RULES
