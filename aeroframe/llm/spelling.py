"""Spelling variants: rare words that are one letter away from a far more frequent one.

The distinct words form a trie that exists only as tables. A node is the hash of
a prefix, and an edge leads from a branching node over a string of letters to
the next one. Each word starts states (word, rest, node) where it
leaves the path of other words with one edit. Joins with the edge table move
all states from node to node, level by level. A state that reaches the end of
its word at the end of another has found a neighbour.

A second trie holds the reversed words. An edit lies in the later half of a
word or of its reversal, so both tries are needed only from the middle of each
word on, where few words still share a node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.line_dedup import LOWER, UPPER
from aeroframe.session import new_work_dir

LETTERS = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingParams:
    """Which words take part, and when a near word is a word's right form."""

    min_letters: int = 7
    min_count: int = 2
    ratio: int = 10  # of the form's occurrences to the word's, at least


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def long_words(docs: DataFrame, min_letters: int = SpellingParams.min_letters) -> DataFrame:
    """Each occurrence (doc_id, word) of a run of at least ``min_letters`` letters, lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def written(table: DataFrame) -> DataFrame:
    """The table read back from the shared folder, where it outlives lost executors."""
    path = new_work_dir(table.sparkSession, "spelling")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def trie_tables(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tables ``exits``, ``edges`` and ``ends`` of the tries of ``words`` (word, n).

    exits: where a word passes a fork, with the ``rest`` of its letters.
    edges: from a fork over ``label`` to ``child``; ``below`` is a small Bloom
    filter of the letters that lead from there to the end of a word.
    ends: the word that ends at a node.
    """
    letters = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))
    spelled = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    depths = F.sequence(F.expr("(char_length(word) + side) div 2"), F.length("word"))
    places = (
        spelled.select("*", letters.alias("letters"), F.explode(depths).alias("depth"))
        .withColumn("node", F.xxhash64("side", F.expr("substring(letters, 1, depth)")))
        .withColumn("next", F.expr("ascii(substring(letters, depth + 1, 1))"))
    )
    forks = places.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high")).filter("low < high").select("node")
    passed = places.filter("depth < char_length(word)").join(forks, "node", "left_semi")
    last = F.struct(F.length("word").alias("depth"), F.xxhash64("side", letters).alias("node"))
    path = passed.groupBy("word", "n", "side").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("path"))
    steps = written(
        path.select("word", "n", "side", F.posexplode("path").alias("i", "at"), F.concat("path", F.array(last)).alias("stops"))
        .select("word", "n", "side", "at.depth", "at.node", F.get("stops", F.col("i") + 1).alias("to"))
        .select("word", "n", "side", "depth", "node", F.col("to.depth").alias("until"), F.col("to.node").alias("child"))
    ).withColumn("rest", F.substring(letters, F.col("depth") + 1, F.length("word")))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.expr("cast(pmod(xxhash64(substring(rest, until - depth + 1)), 64) as int)"))
    edges = steps.groupBy("node", F.expr("left(rest, until - depth)").alias("label"), "child").agg(F.bit_or(bit).alias("below"))
    ends = spelled.select(F.xxhash64("side", letters).alias("node"), F.struct("n", "word").alias("near"))
    return steps.select(F.struct("n", "word").alias("word"), "node", "rest"), written(edges), ends


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n): the set ``near`` of those one edit away.

    An edit inserts, deletes or replaces one code point, so the length of a word
    limits its set. Words without near ones have no row. The rounds end when no
    state is left; their number follows the forks on a word's path, not its length.
    """
    exits, edges, ends = trie_tables(words)
    possible = F.expr("getbit(below, cast(pmod(xxhash64(rest), 64) as int)) = 1")
    after = F.expr("substring(rest, 2)")
    replaced = F.when(F.startswith(after, F.expr("substring(label, 2)")), F.expr("substring(rest, char_length(label) + 1)"))
    deleted = F.when(F.startswith(after, F.col("label")), F.expr("substring(rest, char_length(label) + 2)"))
    first = (
        exits.join(edges, "node").filter(F.left("rest", F.lit(1)) != F.left("label", F.lit(1)))
        .select("word", "below", F.explode(F.array_compact(F.array(replaced, deleted))).alias("rest"), F.col("child").alias("node"))
        .filter(possible)
        .select("word", "rest", "node")
    )
    # A word without its last letter ends at the node before that letter.
    states = written(first.union(exits.filter("char_length(rest) = 1").select("word", F.lit(""), "node")))
    found = []
    while not states.isEmpty():
        found.append(states.filter("rest = ''").join(ends, "node").select("word", "near"))
        onward = states.filter("rest != ''").withColumn("letter", F.left("rest", F.lit(1))).join(edges.withColumn("letter", F.left("label", F.lit(1))), ["node", "letter"])
        moved = onward.filter(F.startswith("rest", "label")).select("word", "below", F.expr("substring(rest, char_length(label) + 1)").alias("rest"), F.col("child").alias("node"))
        states = written(moved.filter(possible).select("word", "rest", "node"))
    pairs = reduce(DataFrame.union, found, exits.select("word", F.col("word").alias("near")).limit(0))
    exact = pairs.filter(F.levenshtein("word.word", "near.word", 1) == 1)
    both = exact.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair"))
    return both.groupBy(F.col("pair.word.word").alias("word")).agg(F.collect_set("pair.near").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """Columns word and root: where the ``form`` of each word's form leads in the end.

    Each round doubles the distance that every word has followed.
    """
    now = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = written(now.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))


def spelling_variants(occurrences: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """Each distinct word with its near words counted and its likely right form.

    ``occurrences`` has one row for each time a word occurs. Words that are
    null, too short or too rare have no row. Columns: word; ``form``, the near
    word with the most occurrences (ties: the first in code-point order), null
    if it is not ``ratio`` times as frequent; ``root``, the end of the chain of
    forms; n, n_near and form_n. Other columns are not read.
    """
    counts = occurrences.filter(F.length("word") >= params.min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counts.filter(F.col("n") >= params.min_count))
    best = F.array_min(F.transform("near", lambda near: F.struct((-near["n"]).alias("less"), near["word"].alias("form"))))
    near = near_words(words).select("word", F.size("near").alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= params.ratio * F.col("n")
    judged = written(
        words.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"))
    )
    ends = roots(judged.filter("form is not null").select("word", "form"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
