"""The corpus operators applied to the tables of a data folder: functions of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import (chats, compression, filter_audit, languages, mixture, near_copies, near_vectors, phrases,
                        repeats, search, secrets, shards, tokens)
from kontor.llm.support import settled
from kontor.sources.tables import load_table

SHARDS = 40
BASE_KINDS = ("assign", "access", "hex")


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The given columns of the documents table."""
    return load_table(spark, data_dir, "documents").select("doc_id", *columns)


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into 40 shards of nearly equal bytes, equal texts together."""
    dealt = shards.shard_documents(documents(spark, data_dir, "text"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, repeats counted."""
    placed, blocks = mixture.mix_sources(documents(spark, data_dir, "text", "source"))
    taken = (mixture.taken_parts(placed, blocks).groupBy("doc_id")
             .agg(F.sum(F.col("end") - F.col("start")).cast("long").alias("taken")))
    return placed.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def secret_findings(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets found in each document: counts and places. Runs that share a ``ledger`` folder scan only what is new."""
    found = secrets.with_findings(documents(spark, data_dir, "text"), ledger=ledger)

    def of(*kinds: str):
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(secrets.listed(of(*BASE_KINDS)), 256).alias("base_sha256"), secrets.listed(F.col("findings")).alias("spans"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids and the bytes they decode to, as counts and digests."""
    tokenizer = tokens.Tokenizer.from_folder(spark, tokenizer_dir)
    encoded = tokens.encode_documents(documents(spark, data_dir, "text"), tokenizer)
    return tokens.decode_documents(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = documents(spark, data_dir, "text", "lang")
    model = languages.fit_languages(docs.where(~held_out))
    return languages.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its class of near copies and how many documents it is linked to."""
    return near_copies.join_near_copies(documents(spark, data_dir, "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = load_table(spark, data_dir, "embeddings")
    return search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that nearly coincide: links, groups and the one to keep of each."""
    return near_vectors.link_vectors(load_table(spark, data_dir, "embeddings"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to models learned from four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    scored = compression.score_documents(documents(spark, data_dir, "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when passages of 100 bytes that occur earlier are removed."""
    left = repeats.remove_repeats(documents(spark, data_dir, "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, of those that occur 30 times or more."""
    docs = load_table(spark, data_dir, "documents").select("text", "lang")
    return phrases.collocations(phrases.frequent_phrases(docs)).withColumn("rank", F.col("rank").cast("long"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and what good or toxic documents that costs."""
    docs = settled(filter_audit.measured(documents(spark, data_dir, "text", "source")))
    labels = load_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    filters = {
        "A": F.col("n_words") < 200,
        "B": F.col("n_distinct") * 100 < F.col("n_words") * 50,
        "C": F.col("n_capitals") * 100 > F.col("n_points") * 2,
        "D": F.col("has_marks"),
        "E": F.col("repeats"),
    }
    return filter_audit.audit_orders(filter_audit.repeats_earlier(docs).join(labels, "doc_id", "left"), filters,
                                     good=F.col("good"), toxic=F.col("toxic"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns, learned text and length, as counts and digests.

    A digest needs a conversation in one piece, so this gathers each in one row.
    """
    windows = chats.chat_windows(conversations, together=True)
    turns = chats.read_turns(F.col("text"), F.col("repeated"))
    read = windows.select(
        "conv_id", F.length("text").cast("long").alias("length"), F.struct("stretch", "window", F.size(turns).alias("n"), F.array_join(
            F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "").alias("turns"),
            chats.learned_text(F.col("text"), F.col("loss")).alias("learned")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("length").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", F.aggregate("parts.n", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_turns"),
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
