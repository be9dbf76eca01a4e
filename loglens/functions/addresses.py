"""Sign-up address rules as anchored regular expressions.

Both rules test the whole string: ``\\z`` anchors at the very end, so a trailing
newline fails (a plain ``$`` would admit it).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Server rule: ASCII letters, digits and _.+- before '@', then a dotted ASCII domain.
STRICT_ADDRESS = r"^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z"

# The Unicode White_Space characters (tab to CR, space, NEL, NBSP, ogham space,
# en quad to hair space, line and paragraph separators, narrow NBSP, medium
# mathematical space, ideographic space).
UNICODE_SPACE = (r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# Form rule: non-space, non-'@' text, '@', such text, a '.', such text.
_PART = f"[^{UNICODE_SPACE}@]+"
LOOSE_ADDRESS = f"^{_PART}@{_PART}\\.{_PART}\\z"


def is_strict_address(col: Column) -> Column:
    return F.coalesce(col.rlike(STRICT_ADDRESS), F.lit(False))


def is_loose_address(col: Column) -> Column:
    return F.coalesce(col.rlike(LOOSE_ADDRESS), F.lit(False))
