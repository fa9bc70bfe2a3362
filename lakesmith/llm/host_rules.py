"""Quality rules that look at a document and at the host it comes from, in Spark's
own functions throughout.

Each document is measured once. Its failures of the content rules are summed by
host, and a host's failure rates are shrunk towards those of all hosts by a beta
prior fitted to them, so a host with few documents is not condemned by one of
them. All documents of a host that mostly fails a rule are dropped, clean-looking
ones too, as are the documents that fail a rule themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.fingerprints import let
from lakesmith.llm.shared import stored
from lakesmith.tables import load

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Content rules over a document's measures; true where the document fails.
CONTENT_RULES = {
    "repeats": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "dup_lines": "n_lines > 3 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 12 * n_words or word_chars < 2 * n_words",
}
#: Fewest words of a document.
LEAST_WORDS = 50
#: Largest failure rate of a host, after shrinking, at which its documents may stay.
MOST_FAILURES = 0.5
#: Hosts that are sent to every executor; more than these are joined by a shuffle, each dealt over SALTS keys.
BROADCAST_HOSTS = 100_000
SALTS = 64


def _word_chars(text: str | Column) -> Column:
    return F.char_length(F.translate(text, WHITE, ""))


def repeated_words(words: Column) -> Column:
    """How many of the words stand in runs of three that occur more than once.

    Most texts repeat no run and are done once their runs' hashes are seen to differ.
    Otherwise the hashes are sorted with their positions in the lower bits; neighbours
    that agree above these bits are compared by their whole hashes.
    """

    def count(runs: Column, low: Column) -> Column:
        def place(entry: Column) -> Column:
            return entry.bitwiseAND(low).cast("int")

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).between(0, low) & (F.get(runs, place(a)) == F.get(runs, place(b))), F.lit(False))

        def covered(entries: Column) -> Column:
            again = F.filter(entries, lambda e, i: same(e, F.get(entries, i + 1)) | same(e, F.get(entries, i - 1)))
            places = F.array_sort(F.transform(again, place))
            steps = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        return let(F.sort_array(F.transform(runs, lambda r, i: r.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))), covered)

    def if_any(runs: Column) -> Column:
        low = (F.pow(F.lit(2.0), F.ceil(F.log2(F.size(runs) + 1))) - 1).cast("long")
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(let(low, lambda bits: count(runs, bits)))

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(let(hashes, runs_of), if_any))


def measure(text: str | Column) -> Column:
    """A struct of a text's measures, all long: n_words, word_chars (code points in
    words), n_symbols, n_lines (lines that have a word), n_dup_lines (those equal to
    an earlier one) and n_repeat_words. All are 0 for null and for texts without words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: _word_chars(line) > 0)
    counts = let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).alias("n_repeat_words"),
        ),
    )
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
    return F.struct(_word_chars(text).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"), counts.alias("counts"))


def beta_prior(hosts: DataFrame, failed: str) -> tuple[float, float]:
    """The beta distribution that host failure rates come from, by their mean and
    their spread beyond chance. ``hosts`` has ``n`` documents and ``failed`` of them per
    host. Hosts that differ no more than by chance give a narrow prior."""
    docs, squares, count, failures, spread = hosts.agg(
        F.sum("n"), F.sum(F.col("n").cast("double") ** 2), F.count("*"), F.sum(failed), F.sum(F.col(failed) * F.col(failed) / F.col("n"))
    ).first()
    if not docs or not failures or failures == docs:
        mean = (failures or 0) / docs if docs else 0.0
        return mean + 1e-3, 1 - mean + 1e-3
    mean = failures / docs
    chance = mean * (1 - mean)
    room = docs - squares / docs - (count - 1)
    alike = (spread - docs * mean * mean - chance * (count - 1)) / (chance * room) if room > 0 else 0.5
    alike = min(max(alike, 1e-3), 0.5)
    weight = (1 - alike) / alike
    return mean * weight, (1 - mean) * weight


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Per host: ``n`` documents, each content rule's failure rate after shrinking
    (``rate_<rule>``) and ``rejected``, whether one of them is over the limit."""
    failures = [F.count_if(F.expr(rule)).alias(name) for name, rule in CONTENT_RULES.items()]
    hosts = stored(measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *failures), "hosts")
    rates = []
    for name in CONTENT_RULES:
        a, b = beta_prior(hosts, name)
        rates.append(((F.col(name) + a) / (F.col("n") + a + b)).alias(f"rate_{name}"))
    rated = hosts.select("host", "n", *rates)
    return rated.withColumn("rejected", F.greatest(*[f"rate_{name}" for name in CONTENT_RULES]) > MOST_FAILURES)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure documents and decide which to keep.

    ``docs`` has doc_id, text and the column named by ``host``. Returns per row
    doc_id, host, the measures of ``measure``, ``base_failed`` (too short, or mostly
    repeated), ``host_rejected`` and ``kept``. Null and empty texts fail for being
    short. Documents without a host are judged alone. Repeated rows count as often
    as they occur.
    """
    measures = docs.select("doc_id", F.col(f"`{host}`").alias("host"), measure("text").alias("m"))
    measured = stored(measures.select("doc_id", "host", "m.word_chars", "m.n_symbols", "m.counts.*"), "measures")
    rejected = stored(host_verdicts(measured).where("rejected").select("host"), "rejected-hosts")
    if rejected.count() <= BROADCAST_HOSTS:
        known = measured.join(F.broadcast(rejected.withColumn("host_rejected", F.lit(True))), "host", "left")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        dealt = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        known = dealt.join(rejected.select("host", F.lit(True).alias("host_rejected"), salts), ["host", "salt"], "left").drop("salt")
    failed = F.expr(" or ".join(f"({rule})" for rule in CONTENT_RULES.values()))
    judged = known.withColumns(
        {
            "base_failed": (F.col("n_words") < LEAST_WORDS) | F.expr(CONTENT_RULES["repeats"]),
            "host_rejected": F.coalesce("host_rejected", F.lit(False)),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected") & ~failed)


def host_judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "host_rejected"]
    return judge_documents(load(spark, tables_dir, "documents")).select(*columns)
