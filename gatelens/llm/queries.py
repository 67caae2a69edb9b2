"""Predefined queries that run the corpus operators with production settings over a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, starmap
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelens.functions.search import array_literal
from gatelens.llm import chat_template
from gatelens.llm.alignment import GroupSummarySpec, TokenAligner
from gatelens.llm.chat import ChatFormatter
from gatelens.llm.corpus import read_table
from gatelens.llm.decontamination import Decontaminator
from gatelens.llm.language_id import LanguageTrainer
from gatelens.llm.language_model import LanguageModel
from gatelens.llm.mixing import MixtureLevel, Mixture
from gatelens.llm.near_duplicates import JaccardJoin
from gatelens.llm.neighbours import NeighbourSearch
from gatelens.llm.packing import Packer, SequenceShape
from gatelens.llm.quality import QualityModel, QualityTrainer
from gatelens.llm.repeats import RepeatRemover
from gatelens.llm.tokenization import ID, TokenizerFile
from gatelens.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, host_and_path
from gatelens.llm.whitening import Whitening, identity_error
from gatelens.operators.lookups import join_side
from gatelens.sources.scratch import materialize, scratch_scope

# Ordinal grades derived from the ``quality`` and ``toxic`` labels, from worst to best.
TOXIC, JUNK, CLEAN = 0, 1, 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Target data mixture. Sources not mapped to a domain default to "web".
SOURCES_BY_DOMAIN = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.25, "reference": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.05

# Lower bound on the size of a 50-word prose passage, assuming at least five bytes per word including the space.
PASSAGE_BYTES = 250

# Vocabulary files, read from the given directory or, by default, from $TOKENIZER_DIR.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Scale (steps per unit) and zero point for quantizing embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 1024, 100_000

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    search = NeighbourSearch()
    neighbours_df = search.search(
        materialize(search.index(embeddings)), embeddings.filter("vec_id % 50 = 0"), k=5
    )
    return materialize(neighbours_df).orderBy("query_id", "rank")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a recurrent and a unigram model, holding out one of seven folds."""
    return LanguageModel().score(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, 7)
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    identifier = LanguageTrainer().fit(docs.filter("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using a Jaccard threshold of 0.85 over 4-word shingles."""
    join = JaccardJoin(words=4, threshold=0.85)
    return join.components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return per-document removal stats and a digest of the remaining text.

    A 50-word passage is often below that threshold and is retained, so ``n_repeated`` counts the bytes in all
    repeats of at least ``PASSAGE_BYTES``, whether or not they are removed.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    remover = RepeatRemover(
        min_bytes=400, report_bytes=PASSAGE_BYTES, shuffle_texts=True
    )
    deduplicated_df = remover.remove(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.expr(
            "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_repeated"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    marked_df = Decontaminator(window=10).mark(docs, benchmark)
    return marked_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels of ``docs``, with three grades: toxic, non-toxic junk and clean."""
    non_toxic_grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, CLEAN
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return QualityTrainer().fit(
        docs,
        read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and the resulting ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    graded_df = quality_model(spark, docs, data_dir).grade(docs, min_grade=CLEAN)
    return graded_df.select(
        "doc_id", "keep", "probability", "expected_grade", "tail_probabilities"
    )


def target_mixture() -> Mixture:
    """Build a mixture weighted by domain and language and uniform over sources.

    The token budget equals the corpus size, with at most three epochs.
    """
    domain = F.lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    language = MixtureLevel(
        "lang", F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT
    )
    return Mixture(
        [
            MixtureLevel("domain", domain, DOMAIN_WEIGHTS),
            language,
            MixtureLevel("source", F.col("source")),
        ]
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for the target mixture, returning one row per sampled document and epoch.

    Only the first ``tokens_taken`` of a row's ``n_tokens`` belong to the mixture.
    """
    sample_df = target_mixture().draw(read_table(spark, data_dir, "documents"))
    return sample_df.select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "place",
        "n_tokens",
        "tokens_taken",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule or host reputation.

    The trailing number in a page's path is its document id. The page is labelled bad if that
    document is junk or toxic, and is unlabelled if the document has no label.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        host_and_path(F.col("url"))["path"], r"/(\d+)(/|\.\w+)?$", 1
    )
    page_docs = pages.select(
        "page_id", "url", doc_id.try_cast("long").alias("doc_id")
    ).dropna(subset="doc_id")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.expr("quality = 0 OR toxic = 1").alias("bad")
    )
    return UrlFilter(URL_RULES).judge(
        pages, join_side(page_docs, labels, ["doc_id"], "inner", spread_by="page_id")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding by rounding down to a grid, and return its first eight whitened components.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null if that overflows a
    long. ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how far the
    output covariance is from the identity. Vectors with a null, non-finite or out-of-range entry are dropped.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)

    points = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("x")
    )
    with scratch_scope() as keep:
        points = materialize(points)
        whitening = Whitening.fit(points, "x", max_components=8)
        points = keep(whitening.whiten(points, "x")).filter(
            F.col("whitened").isNotNull()
        )
    n = F.lit(whitening.n).cast("long")
    sums = sorted(
        points.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col")).collect()
    )
    sums = array_literal([total for _, total in sums], "bigint")
    diffs = F.zip_with(
        "x", sums, lambda value, total: F.try_subtract(F.try_multiply(n, value), total)
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    return (
        points.withColumn("deviation", deviation)
        .select("vec_id", "deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(array_literal(whitening.explained.tolist(), "double"), "pos").alias(
                "explained"
            ),
            F.lit(identity_error(points)).alias("identity_error"),
        )
    )


def _tokenizer(
    tokenizer_dir: str | None, filename: str, special_strings: bool = False
) -> TokenizerFile:
    return TokenizerFile(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename),
        special_strings,
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common those alignments are."""
    aligner = TokenAligner(
        _tokenizer(tokenizer_dir, BYTE_LEVEL_FILE),
        _tokenizer(tokenizer_dir, SENTENCE_PIECE_FILE),
    )
    return aligner.align(
        read_table(spark, data_dir, "documents"),
        GroupSummarySpec("groups_sha256", "string", _group_digests),
    )


def _group_digests(groups: pa.ListArray) -> pa.Array:
    """Return the SHA-256 of each text's groups serialized as ``a1,a2|b1;a3|b2,b3``, or an empty string if none."""
    sides = [
        pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        for ids in groups.values.flatten()
    ]
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(
            groups.offsets, pc.binary_join_element_wise(*sides, "|")
        ),
        ";",
    )
    return pa.array(
        [
            hashlib.sha256(data).hexdigest() if data else ""
            for data in serialized.cast(pa.binary()).to_pylist()
        ]
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into cost-balanced sequences of 2,048 token ids, with the pieces each one contains."""
    tokenizer = _tokenizer(tokenizer_dir, BYTE_LEVEL_FILE, special_strings=True)
    return Packer(tokenizer, SequenceShape(end_id=1, capacity=2048)).pack(
        read_table(spark, data_dir, "documents")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's location in the training sequences, with a checksum of the ids stored there."""
    pieces_df = training_sequences(spark, data_dir, tokenizer_dir).select(
        "sequence_id", "ids", F.inline("pieces")
    )
    byte_offset, n_bytes = (
        (F.col(name) * ID.itemsize).cast("int") for name in ("offset", "length")
    )
    checksum = F.crc32(F.substring("ids", byte_offset + 1, n_bytes)).alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text, with its turn spans and loss mask."""
    return ChatFormatter().format(read_table(spark, data_dir, "conversations"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then compute counts and digests of the turns and loss spans parsed from the output."""
    parts = (
        ChatFormatter()
        .format(conversations)
        .withColumn("spans", F.filter("spans", lambda span: span["loss"]))
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_conversations, _DIGEST_SCHEMA)
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation by streaming its parts in order, since a digest must be computed sequentially."""

    def compute_digests(conv_id: int, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted = part["formatted"]
            turns = chat_template.parse(
                chat_template.BOS_TOKEN + formatted if part["part"] else formatted
            )
            loss_segments = (
                formatted[span["text_start"] : span["text_end"]]
                for span in part["spans"]
            )
            loss_text = "".join(map(chat_template.unescape, loss_segments))
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        return {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    rows = starmap(
        compute_digests,
        groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ),
    )
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)
