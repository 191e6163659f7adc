"""Jobs over a catalog folder's documents and pages: each applies one operator
of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.catalog import table
from claimsmith.llm import (decontamination, fill_in_middle, language_model, languages, lexical_search, near_duplicates,
                            packing, quality, secrets, token_files, toxicity, vector_search, warc)
from claimsmith.llm.tokens import tokenizer_file

#: Labelled documents from which toxicity is learned, at most.
LABELLED_ROWS = 200_000


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document, from its number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages' items."""
    leaks = decontamination.find_leaks(table(spark, data_dir, "documents").select("doc_id", "text"),
                                       table(spark, data_dir, "benchmark"))
    return (leaks.groupBy(F.col("doc.doc_id").alias("doc_id"), "item_id")
            .agg(F.min("position").alias("position"), F.max("matched").alias("matched_words")))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document; a quarter of them is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    profiles = languages.learn_profiles(docs.where(~held_out))
    return languages.detect_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), "languages")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts, a digest of the strong ones, all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("spans", lambda s: s["kind"] != secrets.LINKED)
    return found.select("doc.doc_id", *map(count, secrets.STRONG),
                        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(secrets.LINKED))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a model of the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = language_model.learn_vocabulary(docs)
    network = language_model.train_network(docs, vocabulary)
    return language_model.score_documents(docs, vocabulary, network).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = (table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label")).dropna()
              .where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    model = toxicity.fit(docs.join(F.broadcast(labels), "doc_id"))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of each document and its number of links."""
    found = near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("doc.doc_id", F.col("class_row").alias("class_id"), "links")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that tell poor texts, and whether each document is kept."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.score_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    records = warc.read_archives(warc.write_archives(table(spark, data_dir, "pages")))
    return records.where("reason IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read their boundaries and ids back."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file())
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most like each twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_matches(vectors, F.col("vec_id") % 20 == 0)


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document in fill-in-the-middle order and restored from it."""
    moved = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
