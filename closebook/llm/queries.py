"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.credentials import STRONG_PATTERNS, find_credentials
from closebook.llm.decontamination import mark_leaks
from closebook.llm.fill_in_middle import fill_in_middle, frame_documents, restore_text
from closebook.llm.frames import streamed_sha256
from closebook.llm.language_model import score_documents
from closebook.llm.main_text import extract_main_text
from closebook.llm.minhash import SimilarityConfig
from closebook.llm.near_duplicates import group_near_duplicates
from closebook.llm.packing import complete_steps, pack_pools
from closebook.llm.quality import evaluate_quality
from closebook.llm.token_counts import with_token_counts
from closebook.llm.token_files import read_token_files, write_token_files
from closebook.llm.toxicity import fit_toxicity, with_toxicity
from closebook.llm.url_rules import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_url_rules,
    url_tokens,
    with_site_verdicts,
)
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize, new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Keywords that indicate gambling, pharmacy, adult, advertising and link-farm hosts.
SPAM_WORDS = (
    "bets betting casino poker slots pills viagra adult porn xxx ads spam warez".split()
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_pieces(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Pack `docs` into sequences of up to 4,096 tokens, with a token id checksum for each piece."""
    pieces = pack_pools(docs, WORD_VOCABULARY, end_id=2).select(
        *["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"],
        *["sequence_id", "offset", "tier", "step_id", "rank", "ids"],
    )
    return complete_steps(pieces if with_ids else pieces.drop("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(read_table(spark, folder, "documents"), with_ids=False)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality filter result."""
    return evaluate_quality(
        read_table(spark, folder, "documents"), PIECE_VOCABULARY
    ).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "rejected_by", "script", "n_tokens"],
        *["chars_per_token", "fallback_share", "token_entropy"],
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep per group."""
    docs = read_table(spark, folder, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop("row")


def token_counts(spark: SparkSession, folder: str, max_tokens: int = 512) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `max_tokens`."""
    counts = with_token_counts(read_table(spark, folder, "documents"), BYTE_VOCABULARY)
    over_limit = F.col("n_tokens") > max_tokens
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's strong matches, plus all its spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    strong_kinds = [pattern.kind for pattern in STRONG_PATTERNS]
    return find_credentials(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_spans(*strong_kinds)))
        .cast("long")
        .alias("n_linked"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity. A third are held out from training, selected by id hash."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using leave-one-out corpus counts."""
    return score_documents(read_table(spark, folder, "documents"))


def token_file_index(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_path = output_path or new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"), output_path, BYTE_VOCABULARY, end_id=0
    )
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, folder: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled URLs.

    `labelled` must have `url` and boolean `unwanted` columns. It defaults to `weak_url_labels`.
    """
    pages = read_table(spark, folder, "pages")
    if labelled is None:
        labelled = weak_url_labels(pages, read_table(spark, folder, "labels"))
    return classify_urls(pages, SITE_RULES, mine_url_rules(labelled))


def weak_url_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive weak labels for pages that match no site rule.

    A page is unwanted if its host contains one of `SPAM_WORDS`, or if its path ends in the id of a
    document labelled as toxic or low quality. All other pages are labelled as wanted.
    """
    doc_id = F.regexp_extract("path", r"/([0-9]+)(\.html|/)?$", 1).try_cast("long")
    unmatched = with_site_verdicts(pages.select("url"), SITE_RULES).where(
        F.col("rule").isNull()
    )
    labels = labels.select(
        F.col("doc_id").cast("long"),
        ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"),
    )
    is_spam = F.arrays_overlap(
        url_tokens(), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )
    labelled = skew_safe_join(
        unmatched.withColumn("doc_id", doc_id), labels, "doc_id", "left"
    )
    return labelled.select(
        "url", (is_spam | F.col("bad").eqNullSafe(True)).alias("unwanted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and the closest matching item."""
    docs = read_table(spark, folder, "documents")
    return mark_leaks(docs, read_table(spark, folder, "benchmark"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle form, splits, and output and round-trip digests."""
    framed_docs = materialize(
        frame_documents(read_table(spark, folder, "documents")), "frames", "none"
    )
    return fill_in_middle(framed_docs).select(
        *[
            "doc_id",
            F.col("n_units").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
        ],
        streamed_sha256("frames").alias("output_sha256"),
        F.sha2(restore_text(), 256).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))
