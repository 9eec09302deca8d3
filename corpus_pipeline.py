"""From raw documents to token ids: the steps that make a training corpus, in order.

Each stage takes (spark, docs, folder of tables) and works on everything that the one before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import languages, mixture, near_copies, secrets, tokens
from kontor.session import fresh_dir
from kontor.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fit none of the labelled languages."""
    model = languages.fit_languages(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return languages.identify(rows, model, key="row").where("not rejected").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    later = near_copies.join_near_copies(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # callers may use any column name
    clean = secrets.redacted(F.col("text"), F.col("findings"))
    length = F.length(clean).cast(docs.schema["n_chars"].dataType)
    changed = F.col("row").withField("text", clean).withField("n_chars", length)
    return secrets.with_findings(rows).select(
        F.when(F.size("findings") > 0, changed).otherwise(F.col("row")).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that the sources meet their weights."""
    mixed = mixture.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the number of bytes that they decode to."""
    tokenizer = tokens.Tokenizer.from_folder(spark)
    encoded = tokens.encode_documents(docs, tokenizer)
    return tokens.decode_documents(encoded, tokenizer).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secret scan", redact_secrets),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs, folder = load_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
