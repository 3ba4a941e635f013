"""Quality rules for documents and for the hosts that they come from.

Each document is tested against rules on its length, symbols and repetition.
A host whose documents fail far too often is rejected with all it has: its
failure rate is shrunk towards the rate of all hosts, by a beta prior fitted
to the hosts themselves, so that a few bad documents do not condemn a small
host.  Everything is computed by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions.binding import let
from feedspark.llm.tables import beside, fresh_name, read_corpus, stored

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rules:
    """When a document fails, and when a host is rejected."""

    least_words: int = 20
    #: Percentage of words that may stand in repeated windows.
    most_repeated: int = 30
    #: A host goes when its shrunk failure rate is above this.
    most_failing: float = 0.5


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight words that occurs twice or more in the text.

    Windows are compared by a 64-bit hash.  Sorting them with their positions
    puts equal windows side by side; each repeated window then adds the words
    that the one before it did not cover.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, k, w: F.coalesce(F.get(s, k)["h"] == w["h"], F.lit(False))
        repeated = let(placed, lambda s: F.filter(s, lambda w, k: same(s, k - 1, w) | same(s, k + 1, w)))
        places = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(i - F.get(p, k - 1), F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n))

    # Most texts repeat nothing, which the number of distinct hashes tells at once.
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules look at; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    without = lambda characters: F.char_length(F.translate(text, characters, ""))
    return F.struct(
        without(SPACES).cast("bigint").alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(words_of(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
    )


def measured(df: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """``df`` with a struct column ``quality``: the counts of each text and whether it fails the rules.

    A column that is called ``quality`` already is replaced.  Null and empty
    texts have no words and fail.
    """
    counted = df.drop("quality").withColumn("quality", measures(F.col(text_col)))
    q = F.col("quality")
    n, repeated = q["words"]["n"], q["words"]["repeated"]
    failed = (n < rules.least_words) | (100 * repeated > rules.most_repeated * n)
    return counted.withColumn("quality", F.struct(
        n.alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), failed.alias("base_failed")))


def failing_hosts(documents: DataFrame, host_col: str, rules: Rules = Rules()) -> DataFrame:
    """Hosts whose shrunk failure rate is too high: ``host`` and ``host_rate``.

    The prior is beta(m*s, (1-m)*s).  m is the failure rate of all documents;
    s follows from how much more the hosts' rates differ than chance explains
    (method of moments), and is at least 2.  Null hosts count as one host.
    """
    hosts = documents.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quality.base_failed").cast("bigint")).alias("bad"))
    n, bad = F.col("n"), F.col("bad")
    k, total, failed, squares = hosts.agg(F.count(F.lit(1)), F.sum(n), F.sum(bad), F.sum(bad * bad / n)).first()
    if not total:
        return hosts.select("host", F.lit(0.0).alias("host_rate")).limit(0)
    m = failed / total
    chance = m * (1 - m)
    between = max((squares - failed * m - (k - 1) * chance) / total, 1e-9)
    s = max(chance / between - 1, 2.0)
    rated = hosts.select("host", ((bad + m * s) / (n + s)).alias("host_rate"))
    return rated.where(F.col("host_rate") > rules.most_failing)


#: Up to so many rejected hosts are sent to every executor; more are joined by a shuffle.
FEW_HOSTS = 10_000


def judged(documents: DataFrame, host_col: str = "source", rules: Rules = Rules()) -> DataFrame:
    """Measured documents with their host's verdict, too.

    Adds to ``quality`` the fields host_rate (null unless the host is
    rejected) and kept.  ``documents`` is read several times: pass a table.
    """
    rejected = failing_hosts(documents, host_col, rules)
    host, host_rate = fresh_name(documents, "host"), fresh_name(documents, "host_rate")
    rejected = rejected.select(F.col("host").alias(host), F.col("host_rate").alias(host_rate))
    if len(rejected.take(FEW_HOSTS + 1)) <= FEW_HOSTS:
        rejected = F.broadcast(rejected)
    joined = documents.join(rejected, F.col(host_col).eqNullSafe(F.col(host)), "left")
    kept = ~F.col("quality.base_failed") & F.col(host_rate).isNull()
    verdict = F.struct("quality.*", F.col(host_rate).alias("host_rate"), kept.alias("kept"))
    return joined.withColumn("quality", verdict).drop(host, host_rate)


def rated_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    docs = measured(read_corpus(spark, base, "documents").select("doc_id", "source", "text")).drop("text")
    return judged(stored(docs, "quality")).select("doc_id", "quality.*")


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host does, with all their columns.

    A null or empty text has too few words to pass.  Rows without a source
    form one host.  Repeated rows each count; an empty table stays empty.
    """
    return beside(docs, "quality", lambda rows: judged(stored(measured(rows), "quality")).where("quality.kept"))
