"""Detects credentials, including multi-part credentials that are only recognisable in context.

Strong patterns are sufficient evidence on their own, so their matches are always reported. Weak
patterns, such as a short password, a user name or a host, are common in harmless text. A weak match
is reported only if an interval join finds a complementary match nearby in the same scope: an
identifier or endpoint for a secret, or a secret for either of those. Scopes end at blank lines,
section headers and document separators.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.names import quote_identifiers
from closebook.llm.documents import row_key, sanitize_text
from closebook.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one part of a credential.

    Spans are taken from group 1 of the leftmost, non-overlapping matches of `pattern`. The group
    must be at the end of the match. Matches whose group is shorter than `min_length` are dropped.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    is_weak: bool = True


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = r"""([^\s"',;&<>]+)"""
_NAME_START = r"(?i)(?<![a-z])"
_PASSWORD = "(?:pass(?:word|wd|phrase)?|pwd|secret)"
_BASE64 = "A-Za-z0-9+/_-"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        is_weak=False,
    ),
    CredentialPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{12,})", is_weak=False),
    CredentialPattern("hex", SECRET, r"([0-9a-f]{32,})", is_weak=False),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"{_NAME_START}{_PASSWORD}{_ASSIGNMENT}{_VALUE}",
        min_length=4,
    ),
    CredentialPattern("url_password", SECRET, r"://[^\s/:@]*:([^\s/@]++)(?=@)"),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<![.:{_BASE64}])(?=[{_BASE64}]{{24}})(?<![?&]\w{{1,32}}=)"
        rf"(?=[{_BASE64}]*[a-z])(?=[{_BASE64}]*[A-Z])(?=[{_BASE64}]*[0-9])([{_BASE64}]+=*)",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"{_NAME_START}(?:user(?:_?name)?|login|uid|(?:account|app|client|key|user)[_ ]?s?id)"
        rf"{_ASSIGNMENT}{_VALUE}",
    ),
    CredentialPattern("url_user", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"{_NAME_START}(?:host(?:name)?|server|endpoint){_ASSIGNMENT}([a-z0-9.-]++(?::[0-9]+)?)(?!://)",
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS
_SCOPE_END = CredentialPattern(
    "scope", "scope", r"(\n)(?=[ \t\r]*+(?:\[[\w .-]++\]|---)?[ \t\r]*+\n)"
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_BLOCK_CHARS = 512


def find_credentials(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 256,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and credential `spans`, as structs of `kind`, `start` and `end`.

    Offsets are in code points and `end` is exclusive. Matches are paired if they do not overlap and
    are at most `reach` code points apart. Spans of different kinds may overlap. They are sorted by
    start offset, with ties broken by the order of `patterns`.

    A span covers the captured value. With `whole_matches`, a strong pattern's span covers the full
    match, so an assignment starts at its name. Pairing distance is always measured between values.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    with a null id each get their spans. Other columns are ignored, and empty input produces an
    empty result.
    """
    row_spans = _spans_by_row(docs, patterns, reach, whole_matches)
    joined = docs.select(row_key(docs).alias("row")).join(row_spans, "row", "left")
    return joined.select(
        "row.doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 256,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each credential span in `docs` with `mask`, merging overlapping or adjacent spans.

    If `length_column` is present, it is updated with the new length of each redacted text. All rows
    and other columns are preserved, and texts without spans, including nulls, are unchanged. Time
    and memory are linear in the text length, regardless of the number of spans.
    """
    row_spans = materialize(_spans_by_row(docs, patterns, reach), "credential-spans")
    masked = _mask_spans(sanitize_text(docs["text"]), row_spans["spans"], mask)
    updates = {"text": masked, length_column: F.length(masked)}
    columns = [
        (
            F.when(row_spans["spans"].isNull(), docs[quoted])
            .otherwise(updates[name])
            .alias(name)
            if name in updates
            else docs[quoted]
        )
        for name, quoted in zip(docs.columns, quote_identifiers(docs.columns))
    ]
    return docs.join(row_spans, row_key(docs) == row_spans["row"], "left").select(
        columns
    )


def _spans_by_row(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern],
    reach: int,
    whole_matches: bool = False,
) -> DataFrame:
    matches = materialize(_locate_matches(docs, patterns), "credential-parts")
    columns = ["row", "start", "rank", "end", "kind"]
    strong = matches.where(~F.col("is_weak"))
    if whole_matches:
        strong = strong.withColumn("start", F.col("end") - F.col("match_length"))
    reported = strong.select(columns).union(
        _find_paired_weak_matches(matches, reach).select(columns)
    )
    sorted_spans = F.array_sort(F.collect_set(F.struct(columns[1:])))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(span.kind, span.start, span.end)
    )
    return reported.groupBy("row").agg(spans.cast(_SPANS_TYPE).alias("spans"))


def _locate_matches(
    docs: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with its span and scope number.

    Spark's regex functions do not return the offsets of all matches, so they are computed as a
    running sum of match and gap lengths. Each window partition holds matches from a single text.
    """
    texts = docs.select(row_key(docs), sanitize_text()).toDF("row", "text")
    all_matches = F.concat(
        *(_matches(pattern, rank) for rank, pattern in enumerate(patterns))
    )
    # Scope boundaries are only needed for texts that have a weak match.
    with_scopes = _let(
        all_matches,
        lambda matches: F.when(
            F.exists(matches, lambda match: match.is_weak),
            F.concat(matches, _matches(_SCOPE_END, -1)),
        ).otherwise(matches),
    )
    pattern_window = Window.partitionBy("row", "rank").orderBy("number")
    doc_window = Window.partitionBy("row").orderBy("end")
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    return (
        texts.select("row", F.inline_outer(with_scopes))
        .where(F.col("kind").isNotNull())
        .distinct()
        .repartition("row")
        .withColumn("end", F.sum("advance").over(pattern_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_scope_end).over(doc_window))
        .where(F.col("is_long_enough") & ~is_scope_end)
        .select(
            "row",
            "scope",
            "start",
            "end",
            "match_length",
            "rank",
            "kind",
            "is_secret",
            "is_weak",
        )
    )


def _matches(pattern: CredentialPattern, rank: int) -> Column:
    """Return a struct per match, with its span `length` and end offset from the previous match."""
    regex = F.lit(pattern.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all("text", regex, 0).alias("whole"),
        F.regexp_extract_all("text", regex, 1).alias("span"),
        F.split("text", regex).alias("gap"),
    )
    match_structs = F.transform(
        F.filter(matches, lambda match: match.whole.isNotNull()),
        lambda match, index: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.role == SECRET).alias("is_secret"),
            F.lit(pattern.is_weak).alias("is_weak"),
            index.alias("number"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole).alias("match_length"),
            F.length(match.span).alias("length"),
            (F.length(match.span) >= pattern.min_length).alias("is_long_enough"),
        ),
    )
    return F.when(F.regexp_like("text", regex), match_structs).otherwise(F.array())


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary match within `reach`. Each may appear twice.

    The interval join is an equi-join on bins of `reach` code points. The weak side is assigned to
    the bins of its start and end offsets, and the partner side to its own bins and adjacent ones.
    """
    bins = [F.floor(F.col(bound) / max(reach, 1)) for bound in ("start", "end")]
    nearby_bins = [bin_id + offset for bin_id in bins for offset in (-1, 0, 1)]
    weak = matches.where("is_weak").withColumn(
        "stretch", F.explode(F.array_distinct(F.array(bins)))
    )
    partners = matches.select(
        "row",
        "scope",
        F.explode(F.array_distinct(F.array(nearby_bins))).alias("stretch"),
        (~F.col("is_secret")).alias("is_secret"),
        "start",
        "end",
    )
    join_keys = ("row", "scope", "stretch", "is_secret")
    distance = F.greatest(
        F.col("partner.start") - F.col("weak.end"),
        F.col("weak.start") - F.col("partner.end"),
    )
    keys_equal = [F.col(f"weak.{key}") == F.col(f"partner.{key}") for key in join_keys]
    # Spark's size estimate ignores the rows added by explode, so prevent a broadcast join.
    partners = partners.alias("partner").hint("merge")
    return weak.alias("weak").join(
        partners, [*keys_equal, distance.between(0, reach)], "left_semi"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` in `text` with `mask`.

    Starts and ends are sorted independently, so unmasked text lies between each end and the next
    start.
    """
    starts = F.array_append(spans["start"], F.length(text))
    ends = F.array_prepend(F.array_sort(spans["end"]), 0)
    gaps = F.filter(
        F.arrays_zip(ends.alias("low"), starts.alias("high")),
        lambda gap, index: (gap.low < gap.high)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def extract_gap(blocks: Column, gap: Column) -> Column:
        first, last = (F.floor(offset / _BLOCK_CHARS) for offset in (gap.low, gap.high))
        block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substr(block_text, gap.low % _BLOCK_CHARS + 1, gap.high - gap.low)

    # `substr` scans from the start of the string, so apply it only to the blocks covering the gap.
    unmasked_segments = _let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        lambda blocks: F.transform(gaps, lambda gap: extract_gap(blocks, gap)),
    )
    return F.array_join(unmasked_segments, mask)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
