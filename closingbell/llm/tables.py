"""Read the Parquet input tables for the text corpus queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in `folder`, each a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: doc_id, quality (0 or 1) and toxic (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training data: item_id and text."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: page_id, url and html."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: vec_id and embedding."""
        return self._read("embeddings")
