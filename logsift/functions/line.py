"""Grammar of one access-log line and the column expressions that split it.

A line has fourteen parts separated by single spaces::

    ip identifier email [time offset] request url protocol status bytes "referer" "user_agent" "go_agent" processing_time

Ten space-free tokens (the fourth starts with ``[``, the fifth ends with
``]``), then three double-quoted fields in which a backslash escapes the next
character, then one space-free token.  The zone offset is dropped, which
leaves thirteen parsed fields.

The split runs the regular expression once per line: ``regexp_replace`` joins
the thirteen groups with a separator and ``split`` cuts them apart again.  A
line that does not match comes back unchanged and splits into one piece, which
is how malformed lines are recognised without a second regex pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen parsed fields, in line order.
PARSED_FIELDS = (
    "ip",
    "identifier",
    "email",
    "time",
    "request",
    "url",
    "protocol",
    "status_code",
    "bytesize",
    "referer",
    "user_agent",
    "go_agent",
    "processing_time",
)

_TOKEN = r"([^ ]++)"
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# Java regex for a well-formed line; groups 1..13 are PARSED_FIELDS.
LINE_PATTERN = (
    r"(?s)\A"
    + " ".join([_TOKEN] * 3)
    + r" \[([^ ]*+) [^ ]*\] "
    + " ".join([_TOKEN] * 5)
    + " "
    + " ".join([_QUOTED] * 3)
    + " "
    + _TOKEN
    + r"\z"
)

# A quoted field that ends at a quote after an even number of backslashes,
# which is therefore not escaped; {0} are the characters it may hold.
_ENDS_UNESCAPED = r'"((?:{0}*[^\\{1}])?(?:\\\\)*+)"'

# Java regex for a line that was set aside because of spaces in its url or
# unescaped quotes in its user agent; groups 1..13 are PARSED_FIELDS.  As the
# later fields must look right, the shortest url that fits is the right one.
RECOVERY_PATTERN = (
    r"(?s)\A"
    + " ".join([_TOKEN] * 3)
    + r" \[([^ ]*+) [^ ]*\] "
    + _TOKEN
    + r" (.+?) (-|HTTP/[^ ]++) ([0-9]{3}) ([0-9]++|-) "
    + _QUOTED
    + " "
    + _ENDS_UNESCAPED.format(".", "")
    + " "
    + _ENDS_UNESCAPED.format('[^"]', '"')
    + r" (-|[0-9]++(?:\.[0-9]++)?)\z"
)

_SEP = "\u0001"
_JOINED = _SEP.join(f"${i}" for i in range(1, 14))


def joined_fields(value: Column) -> Column:
    """The line regex applied once: the 13 fields split apart when the line
    matches, else the unchanged line as a single piece."""
    return F.split(F.regexp_replace(value, LINE_PATTERN, _JOINED), _SEP)


def finish_fields(value: Column, joined: Column) -> Column:
    """ARRAY<STRING> of the 13 fields of a well-formed line, else NULL, from
    :func:`joined_fields`.  A line that already contains the separator
    character takes the slower path of one ``regexp_extract`` per field, so
    the result is exact for every input."""
    slow = F.when(
        value.rlike(LINE_PATTERN),
        F.array(*[F.regexp_extract(value, LINE_PATTERN, i) for i in range(1, 14)]),
    )
    return F.when(value.contains(_SEP), slow).when(F.size(joined) == 13, joined)


def split_line(value: Column) -> Column:
    """ARRAY<STRING> of the 13 fields of a well-formed line, else NULL.

    As one expression; :func:`logsift.operators.parse.with_fields` runs the
    regex once per line by materialising :func:`joined_fields` first."""
    return finish_fields(value, joined_fields(value))


def is_well_formed(value: Column) -> Column:
    """True when the line matches the grammar; NULL lines are malformed."""
    return F.coalesce(value.rlike(LINE_PATTERN), F.lit(False))


def field(fields: Column, name: str) -> Column:
    """One named field out of the array made by :func:`split_line`."""
    return F.get(fields, PARSED_FIELDS.index(name))


def recovered_fields(value: Column) -> Column:
    """ARRAY<STRING> of the 13 fields of a malformed line that differs from the
    grammar only by spaces in the url or quotes in the user agent, else NULL.
    Meant for the few malformed lines, not for every line."""
    return F.when(
        value.rlike(RECOVERY_PATTERN), F.array(*[F.regexp_extract(value, RECOVERY_PATTERN, i) for i in range(1, 14)])
    )
