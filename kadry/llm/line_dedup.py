r"""Removal of lines that repeat an earlier line up to a few edited words.

Two lines repeat each other if they have the same words, or if replacing,
inserting or deleting one word turns one into the other; in lines of 20 words or
more, one word in ``WORDS_PER_EDIT`` may be edited so.  Of such lines the
earliest stays, in the order of key and line number.  Lines of fewer than
``MIN_WORDS`` words must have the same words, since one word is too large a part
of them.  Lines without words always stay.

Lines with the same words are found by hash.  For the rest, every line of up to
19 words emits the hash of each variant that lacks one word, and equal variants
meet in a grouping.  Variants that lack the word at the same place, or a variant
and a whole line, are exactly one edit apart, so equal 128-bit hashes verify the
edit distance, and one comparison with the group's earliest line settles each
member: no pairs are listed, however large the group.  Only lines that share
their first or second half with another line need variants, as one edit leaves
one half as it was.

Longer lines may differ in more words, and have too many variants to list.  What
``k`` edits leave of a line still holds all but ``2 k`` of its pairs of
neighbouring words.  So if all pairs are put in one order, two such lines share
one of their first ``2 k + 1``.  The order starts with the rarest words, which
keeps passages that many lines share out of the keys as long as a line has
anything of its own.  Lines that share a key are compared: each with the earliest line
of its group, and if it isn't like that one, with all others before it.  A few
bits that tell which words a line has an odd number of rule out most pairs, so
that only texts of likely pairs are brought together for their edit distance over
words.  The comparisons of bits grow faster than the lines in groups of many
lines that share their rarest words and yet differ.

Everything is built-in SQL.  Texts that are null, empty or blank have no lines
to remove.  Rows equal in key and text count as one document; the key may be
null.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kadry.llm.tables import stored
from kadry.operators.joins import broadcast_if_small

MIN_WORDS = 5
#: Words of the longer line for each edited word, from two edits on.
WORDS_PER_EDIT = 10
#: Fewest words of a line that can be two edits away from another.
LONG = 2 * WORDS_PER_EDIT - 2
#: Counters of words; several words share one.
COUNTERS = 2**15
#: Bits kept of a key by which long lines meet.  Edit distance tells equal keys of different words apart.
KEY_BITS = 40

#: The text's lines, each as its words with one space between them.  Most lines are so already.
_LINES = r"""
transform(split(_text, '\n'), _line ->
    if(contains(_line, '  ') or contains(_line, '\t') or contains(_line, '\r') or contains(_line, '\u000B') or contains(_line, '\u000C'),
       array_join(array_remove(split(translate(_line, '\t\n\u000B\u000C\r', '     '), ' '), ''), ' '), trim(_line)))
"""
#: First and second half as they are, and as they are in a line with one word less.
_HALVES = """
transform(flatten(transform(array(size(_words), size(_words) - 1), m -> array(
    struct(m as m, 0 as side, slice(_words, 1, int(m div 2)) as half),
    struct(m as m, 1 as side, slice(_words, size(_words) - int(m - m div 2) + 1, int(m - m div 2)) as half)
))), x -> xxhash64(x))
"""
#: Variants without one word, to meet those that lack the same place (``alike``)
#: and whole lines with one word less; and the whole line, to meet such variants.
#: ``_shared`` holds the places in ``_HALVES`` of the halves that other lines have
#: too: a word is left out only where the half without it is one of them.
_VARIANTS = """
concat(
    transform(
        transform(
            filter(sequence(1, size(_words)), j -> array_contains(_shared, if(j > size(_words) div 2, 0, 1))),
            j -> struct(j, concat(slice(_words, 1, j - 1), slice(_words, j + 1, size(_words))) as rest)
        ),
        x -> struct(xxhash64(x.j, x.rest) as a, xxhash64(x.rest, x.j) as b, true as alike)
    ),
    transform(
        transform(
            filter(sequence(1, size(_words)), j -> array_contains(_shared, if(j > (size(_words) - 1) div 2, 2, 3))),
            j -> concat(slice(_words, 1, j - 1), slice(_words, j + 1, size(_words)))
        ),
        rest -> struct(xxhash64(0, rest) as a, xxhash64(rest, 0) as b, false as alike)
    ),
    filter(
        array(struct(xxhash64(0, _words) as a, xxhash64(_words, 0) as b, true as alike)),
        x -> arrays_overlap(_shared, array(0, 1))
    )
)
"""
#: Words as single characters, so that an edit distance over characters counts
#: words.  Two different words get the same one of 983,040 characters hardly ever.
_AS_CHARACTERS = """
decode(unhex(concat('000', array_join(
    transform(_words, word -> hex(65536 + pmod(xxhash64(word), 983040))), '000'))), 'UTF-32')
"""

#: One bit for each of 128 kinds of words: whether the line has an odd number of them.
_ODD_WORDS = """
struct(
    aggregate(_hashes, 0L, (bits, x) -> bits ^ if(x < 0, shiftleft(1L, int(shiftright(x, 40) & 63)), 0L)) as a,
    aggregate(_hashes, 0L, (bits, x) -> bits ^ if(x < 0, 0L, shiftleft(1L, int(shiftright(x, 40) & 63)))) as b
)
"""


def _may_be_alike(one: str, other: str) -> str:
    """False for most lines that are too many edits apart.  An edit changes the
    oddness of two kinds of words at most, or of one if it changes the length."""
    longer = f"greatest({one}.n, {other}.n)"
    return f"""
        {longer} >= {2 * WORDS_PER_EDIT} and abs({one}.n - {other}.n) <= {longer} div {WORDS_PER_EDIT}
        and bit_count({one}.odd.a ^ {other}.odd.a) + bit_count({one}.odd.b ^ {other}.odd.b)
            <= 2 * ({longer} div {WORDS_PER_EDIT}) - abs({one}.n - {other}.n)
    """


def _rarity(words: DataFrame) -> Column:
    """How frequent the words of each counter are, as an array of small numbers."""
    counters = words.select(F.explode("_words").alias("word")).groupBy(F.expr(f"int(xxhash64(word) & {COUNTERS - 1})").alias("place")).count()
    rarity = [0] * COUNTERS
    for place, n in counters.collect():  # at most one row a counter
        rarity[place] = min(int(2 * math.log2(n + 1)), 63)
    return F.split(F.lit(",".join(map(str, rarity))), ",").cast("array<int>")


def _rarest_pairs(ranks: Column) -> Column:
    """The pairs of neighbours in ``_hashes`` by which a long line meets others, rarest words first."""

    def paired(a: Column, b: Column) -> Column:
        rank = [F.get(ranks, own.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")) for own in (a, b)]
        return F.shiftleft((rank[0] + rank[1]).cast("long"), 56) + F.shiftrightunsigned(a.bitwiseXOR(F.shiftleft(b, 1)), 8)

    pairs = F.zip_with(F.slice("_hashes", 1, F.size("_hashes") - 1), F.slice("_hashes", 2, F.size("_hashes") - 1), paired)
    # The other line may be longer and so allow more edits than this one.
    edits = F.expr(f"size(_hashes) div {WORDS_PER_EDIT - 1}").cast("int")
    rarest = F.slice(F.sort_array(pairs), F.lit(1), 2 * edits + 1)
    return F.array_distinct(F.transform(rarest, lambda pair: pair.bitwiseAND(F.lit(2**KEY_BITS - 1))))


def _alike(pairs: DataFrame, named: DataFrame) -> DataFrame:
    """The lines ``id`` that are few enough edits apart from the line ``other``."""
    pairs = stored(pairs)
    wanted = broadcast_if_small(stored(pairs.select("id").union(pairs.select("other")).distinct()))
    texts = named.join(wanted, "id", "left_semi").dropDuplicates(["id"]).select("id", F.split("_plain", " ").alias("_words"))
    texts = stored(texts.select("id", F.expr(_AS_CHARACTERS).alias("own")))
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("own").alias("own_other")), "other")
    allowed = f"int(greatest(length(own), length(own_other)) div {WORDS_PER_EDIT})"
    return both.where(f"levenshtein(own, own_other, {allowed}) >= 0").select("id").distinct()


def _edited_long_lines(lines: DataFrame) -> DataFrame:
    """Places ``at`` of the long lines that repeat an earlier one up to two or more edited words."""
    # A line's own hash names it, so that exact repeats count as one line here.
    named = lines.where(f"length(_plain) - length(replace(_plain, ' ', '')) >= {LONG - 1}").select(F.xxhash64("_plain").alias("id"), "at", "_plain")
    ranks = _rarity(named.select(F.split("_plain", " ").alias("_words")))
    # A generator hashes each word once, however often its hash is needed.
    hashes = named.select("id", "at", F.explode(F.array(F.expr("transform(split(_plain, ' '), word -> xxhash64(word))"))).alias("_hashes"))
    rows = stored(hashes.select("id", "at", F.size("_hashes").alias("n"), F.expr(_ODD_WORDS).alias("odd"), _rarest_pairs(ranks).alias("keys")))
    # Most keys belong to one line only, or to lines of other lengths.
    by_length = Window.partitionBy("key").orderBy("n")
    keys = rows.select("id", "n", F.explode("keys").alias("key")).repartition("key").distinct()
    met = keys.withColumns({"before": F.lag("n").over(by_length), "after": F.lead("n").over(by_length)})
    keys = stored(met.where(f"n - before <= n div {WORDS_PER_EDIT} or after - n <= after div {WORDS_PER_EDIT}").select("id", "key"))
    firsts = stored(rows.groupBy("id").agg(F.min(F.struct("at", "n", "odd")).alias("line")).select("id", F.col("line.at").alias("first"), "line.n", "line.odd"))

    line = F.struct("first", "id", "n", "odd")
    keys = keys.join(firsts, "id").select("key", line.alias("line"))
    keys = keys.withColumn("least", F.min("line").over(Window.partitionBy("key"))).where("line.id != least.id")
    keys = stored(keys.select("key", "line", F.when(F.expr(_may_be_alike("line", "least")), F.col("least.id")).alias("other")))
    near = keys.where("other is not null").select("line.id", "other").distinct()
    found = stored(_alike(near, named))
    # What isn't like the earliest line of a group is compared with all others before it.
    rest = keys.select("key", "line", "line.id").join(found, "id", "left_anti").drop("id")
    others = keys.select("key", F.col("line").alias("earlier"))
    pairs = rest.join(others, (rest["key"] == others["key"]) & F.expr("earlier.first < line.first") & F.expr(_may_be_alike("line", "earlier")))
    found = found.union(_alike(pairs.select("line.id", F.col("earlier.id").alias("other")).distinct(), named))
    return firsts.join(found, "id", "left_semi").select(F.col("first").alias("at"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Places ``at`` (document, line number) of the lines that repeat an
    earlier one, for documents with columns ``_document`` and ``_text``."""
    lines = documents.select("_document", F.posexplode_outer(F.expr(_LINES)).alias("_n", "_plain")).where("_plain != ''")
    lines = lines.select(F.struct("_document", "_n").alias("at"), "_plain")
    short = F.expr(f"length(_plain) - length(replace(_plain, ' ', '')) + 1 between {MIN_WORDS} and {2 * WORDS_PER_EDIT - 1}")
    halves = F.when(short, F.expr(_HALVES.replace("_words", "split(_plain, ' ')")))
    hashed = stored(lines.select("at", F.xxhash64("_plain").alias("a"), F.xxhash64("_plain", F.lit(0)).alias("b"), halves.alias("halves")))
    groups = hashed.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = hashed.join(groups, ["a", "b"], "left").withColumn("repeats", F.coalesce(F.col("at") > F.col("first"), F.lit(False)))
    marked = stored(marked.select("at", "halves", "repeats"))

    halves = marked.where("not repeats").select("at", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").count().where("count > 1")
    candidates = halves.join(shared, "half", "left_semi").groupBy("at").agg(F.collect_set("place").alias("_shared"))
    words = lines.where(short).join(candidates, "at").select("at", "_shared", F.split("_plain", " ").alias("_words"))
    variants = stored(words.select("at", F.expr(f"inline({_VARIANTS})")))
    first = variants.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.min(F.when(F.col("alike"), F.col("at"))).alias("first_alike")
    )
    met = variants.join(first.where("n > 1"), ["a", "b"]).where("at > if(alike, first, first_alike)")
    return marked.where("repeats").select("at").union(met.select("at")).union(_edited_long_lines(lines)).distinct()


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without its repeated lines in ``text``, and two columns more:
    ``removed_lines``, the numbers of the lines removed, from 0, and
    ``share_left``, the part of the text's characters that is left.  Columns of
    these names in ``df`` are replaced."""
    documents = df.withColumns({"_document": F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("copy")), "_text": F.col(text)})
    removed = (
        repeated_lines(documents.select("_document", "_text"))
        .groupBy("at._document")
        .agg(F.sort_array(F.collect_set("at._n")).alias("_removed"))
    )
    removed = stored(removed)  # where it is small, the texts aren't shuffled
    kept = """
        array_join(flatten(transform(array(split(_text, '\n')), lines ->
            transform(array_except(sequence(0, size(lines) - 1), _removed), i -> lines[i]))), '\n')
    """
    rows = documents.join(removed, "_document", "left")
    rows = rows.withColumn(text, F.expr(f"if(_removed is null, _text, {kept})"))
    share = F.when(F.length("_text") > 0, F.length(text) / F.length("_text")).otherwise(1.0)
    return rows.withColumns(
        {"removed_lines": F.coalesce("_removed", F.array().cast("array<int>")), "share_left": F.coalesce(share, F.lit(1.0))}
    ).drop("_document", "_text", "_removed")


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines taken out."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
