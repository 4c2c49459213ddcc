"""Reports that run each corpus operator on a data directory, replacing long texts and lists with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import licence_scan, quality_classifier, quality_rules
from ledgerlake.llm.byte_bpe import ByteBpe, encode_and_decode
from ledgerlake.llm.chat_trees import format_conversations, read_back
from ledgerlake.llm.decontamination import find_contamination
from ledgerlake.llm.documents import read_table
from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.secret_scan import BASE_RULES, find_secrets
from ledgerlake.llm.simhash import find_near_duplicates
from ledgerlake.llm.token_counts import TokenCounter, count_tokens
from ledgerlake.llm.vocabulary import resolve_tokenizer_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MIN_GOOD_SCORE = 0.3

# Hold out one in five documents from training. A null id has no label and isn't held out.
HOLDOUT_CONDITION = "coalesce(crc32(BINARY(STRING(doc_id))) % 5 = 0, false)"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts and whether it passes the base rules and its language's certified cutoffs."""
    verdicts = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    failed_rules_sql = "array_join(failed_rules, ',') AS failed_rules"
    return verdicts.selectExpr(
        "doc_id",
        *quality_rules.BASE_COUNTS,
        "base_failed",
        "kept",
        failed_rules_sql,
        "false_rejection_bound",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = tuple(rule.kind for rule in BASE_RULES)
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, span -> span.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap with benchmark items, and whether it is contaminated."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest_sql = "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256"
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        digest_sql,
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line-level classifier trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    )
    # Round because floating-point sums across partitions differ slightly between runs.
    scores = quality_classifier.score(docs, weights).withColumn(
        "score", F.round("score", 9)
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"INT(score >= {MIN_GOOD_SCORE}) AS predicted",
        "BIGINT(size(line_scores)) AS n_lines",
        "BIGINT(size(filter(line_scores, good -> good < 0.5))) AS n_bad_lines",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    return encoded_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the model's context length."""
    counter = TokenCounter.from_tokenizer_file(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and dropped line counts, with a digest of the deduplicated text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "n_lines",
        "BIGINT(size(dropped)) AS n_dropped",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most likely confirmed licence family (or ``unknown``) and all confirmed families."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licence_scan.scan(docs, licence_scan.train(docs))
    confirmed = scanned.withColumn(
        "confirmed", F.expr("filter(findings, finding -> finding.confirmed)")
    )
    best_sql = "array_max(transform(confirmed, each -> struct(each.probability, each.overlap, each.family)))"
    return confirmed.withColumn("best", F.expr(best_sql)).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{licence_scan.UNKNOWN}') AS licence",
        "round(best.probability, 4) AS probability",
        "round(best.overlap, 4) AS template_overlap",
        "array_join(sort_array(array_distinct(confirmed.family)), ',') AS families",
        "n_paragraphs",
        "BIGINT(size(confirmed)) AS n_confirmed",
        "BIGINT(size(findings) - size(confirmed)) AS n_unconfirmed",
    )


def chat_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`chat_round_trip` on the conversations table in ``data_dir``."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"), tokenizer_dir)


REPORTS = (
    quality_verdicts,
    secret_spans,
    benchmark_overlap,
    simhash_components,
    quality_scores,
    token_round_trip,
    token_lengths,
    shared_line_removal,
    licence_families,
    chat_digests,
)


def encoded_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and return the :func:`token_round_trip` columns followed by ``token_ids``."""
    return encode_and_decode(
        docs, ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    ).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as trees, decode them from their tokens, and hash the turns and loss text of each."""
    codec = ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return read_back(format_conversations(turns, codec), codec).selectExpr(
        "conv_id",
        "BIGINT(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "BIGINT(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "BIGINT(length(formatted)) AS formatted_chars",
    )
