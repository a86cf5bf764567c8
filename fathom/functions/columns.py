"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM-side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabet that turns a 5-bit block value into the check character of an 18-character CRM id.
CRM_SUFFIX_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ012345"


def crm_id_18(col: Column | str) -> Column:
    """Convert a 15-character case-sensitive CRM id to its 18-character form.

    For each of the three 5-character blocks, bit j (first character = lowest bit) is set when
    character j is an upper-case letter A-Z; the block value indexes the suffix alphabet.
    Ids of any other length pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    suffix = []
    for block in range(3):
        value = F.lit(0)
        for j in range(5):
            ch = F.substring(c, block * 5 + j + 1, 1)
            value = value + F.when(ch.rlike("^[A-Z]$"), F.lit(1 << j)).otherwise(F.lit(0))
        suffix.append(F.substring(F.lit(CRM_SUFFIX_ALPHABET), value + 1, 1))
    return F.when(F.length(c) == 15, F.concat(c, *suffix)).otherwise(c)


# Canonical sales segments, matched case-insensitively after trimming and turning ' - ' into '-'.
SALES_SEGMENTS = ["SMB", "Mid-Market", "Large", "PubSec"]


def clean_sales_segment(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    norm = F.lower(F.replace(F.trim(c), F.lit(" - "), F.lit("-")))
    out = F.lit("Unknown")
    for seg in reversed(SALES_SEGMENTS):
        out = F.when(norm == F.lit(seg.lower()), F.lit(seg)).otherwise(out)
    return F.when(c.isNull(), F.lit("Unknown")).otherwise(out)


TRACKER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def parse_tracker_time(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS.mmm`` to ``timestamp_ntz``; anything else gives NULL.

    The naive value is composed from the validated text, so it never depends on the
    session time zone, and impossible dates (month 13, hour 99) give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    ntz = F.try_make_timestamp_ntz(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.substring(c, 9, 2).cast("int"),
        F.substring(c, 12, 2).cast("int"), F.substring(c, 15, 2).cast("int"),
        F.substring(c, 18, 6).cast("decimal(8,6)"))
    return F.when(c.rlike(TRACKER_TIME_PATTERN), ntz)


def epoch_to_ntz(col: Column | str) -> Column:
    """Epoch seconds (double, millisecond fractions) to a naive UTC timestamp, time-zone free."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.round(c * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def fiscal_year(col: Column | str, first_month: int = 2) -> Column:
    """Fiscal year named for the calendar year in which it ends (first month February by default)."""
    c = F.col(col) if isinstance(col, str) else col
    if first_month == 1:
        return F.year(c)
    return F.year(c) + F.when(F.month(c) >= first_month, F.lit(1)).otherwise(F.lit(0))


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def version_key(col: Column | str) -> Column:
    """Numeric sort key of a dotted release version, e.g. 17.10.0 > 17.9.2."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(F.regexp_replace(c, r"[^0-9.].*$", ""), r"\."),
                       lambda p: F.try_to_number(p, F.lit("9999999999")).cast("bigint"))


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4_PATTERN = (r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
                r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$")
IPV6_PATTERN = (r"^(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?::"
                r"(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?)$")


def is_ip_address(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(IPV4_PATTERN) | (c.rlike(IPV6_PATTERN) & (F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit(""))) <= 7))


def url_param(col: Column | str, name: str) -> Column:
    """First value of query parameter ``name``, percent-decoded; NULL if absent or undecodable."""
    c = F.col(col) if isinstance(col, str) else col
    query = F.regexp_extract(c, r"^[^?#]*\?([^#]*)", 1)
    raw = F.regexp_extract(F.concat(F.lit("&"), query), r"&" + name + r"=([^&]*)", 1)
    has = F.concat(F.lit("&"), query).rlike(r"&" + name + r"=")
    return F.when(c.isNotNull() & has, F.try_url_decode(raw))


def clean_page_path(col: Column | str) -> Column:
    """Page path of a URL: no scheme, host, query or fragment; date segments collapsed, digits,
    a trailing ``.html`` and a trailing slash removed (a bare ``/`` stays)."""
    c = F.col(col) if isinstance(col, str) else col
    path = F.regexp_extract(c, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    path = F.regexp_replace(path, r"/\d{4}/\d{2}/\d{2}/", "/")
    path = F.regexp_replace(path, r"[0-9]", "")
    path = F.regexp_replace(path, r"\.html$", "")
    return F.when(path == "/", path).otherwise(F.regexp_replace(path, r"/$", ""))


# ---------------------------------------------------------------------------------------------
# Cleaning, banding, rule classification and enum decoding

OPEN_END_DATE = "9999-12-31"


def negative_to_null(col: Column | str) -> Column:
    """Sentinel clean-up: negative numbers (such as -1 for 'unknown') become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c >= 0, c)


def open_end(col: Column | str) -> Column:
    """A NULL end date becomes the far-future open end 9999-12-31."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(OPEN_END_DATE).cast("date"))


def bucketize(col: Column | str, edges: list[float], labels: list[str], shared_edge_to_lower: bool = True) -> Column:
    """Label of the band a value falls in; ``labels`` has one more entry than ``edges``.

    With ``shared_edge_to_lower`` a value equal to an edge belongs to the lower band (``<=``),
    otherwise to the upper band (``<``). NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        test = (c <= edge) if shared_edge_to_lower else (c < edge)
        out = F.when(test, F.lit(label)).otherwise(out)
    return F.when(c.isNotNull(), out)


def classify_by_rules(rules: list[tuple[Column, str]], default: str | None = None) -> Column:
    """The label of the first rule whose condition holds, else ``default``."""
    out = F.lit(default)
    for cond, label in reversed(rules):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def decode_enum(col: Column | str, mapping: dict, default: str | None = None) -> Column:
    """Integer (or code) to label through a literal map; unknown codes give ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[c], F.lit(default))


def slug(col: Column | str) -> Column:
    """Lower-case slug for matching names across systems: runs of non-alphanumerics become '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(c)), r"[^a-z0-9]+", "-"), r"^-|-$", "")


def ntz_micros(col: Column | str) -> Column:
    """Microseconds of a naive timestamp since 1970-01-01 00:00, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def local_time(col: Column | str, zone: str) -> Column:
    """A naive UTC timestamp as the wall-clock time of a zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(col) if isinstance(col, str) else col)


def date_key(col: Column | str) -> Column:
    """A date as the whole number YYYYMMDD."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.day(c)).cast("int")
