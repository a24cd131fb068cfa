"""Edit-distance similarity joins and connected components on DataFrames.

``similar_pairs`` finds every pair of strings within a group whose
Levenshtein distance is at most ``k``, without pairing all strings of a
group.  It uses the lossless partition scheme of Pass-Join (Li et al.,
2011): a string ``r`` of length ``>= k+1`` is cut into ``k+1`` segments;
any ``s`` within distance ``k`` contains one of them intact, starting near
the same position.  Segments and the matching substrings of candidates
meet in an equi-join on (group, length of r, segment number, text), and
only those candidates are verified with Spark's ``levenshtein``.  Strings
shorter than ``k+1`` pair with strings at most ``k`` longer through an
equi-join on length, since every such pair may be a match.

``similar_groups`` gives the groups that such pairs connect without listing
the pairs, and ``similar_across`` compares two sets of strings.  Small
groups are settled in a row each.  In large ones, where too many strings share
a segment, ``similar_groups`` cuts it out and looks for shared segments of what
is left, since that must be as similar.

``connected_components`` labels each vertex with the smallest vertex of
its component by alternating star contractions; each round is checkpointed
to the shared folder to keep lineage short.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.sources.tables import ensure_checkpoint_dir, written

#: Up to so many comparisons for each string, strings are compared directly instead of looking for shared segments.
PAIRS_EACH = 50


def _int_range(lo: Column, hi: Column) -> Column:
    """[lo, hi] as an int array, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def _segment(length: Column, k: Column, i: Column) -> tuple[Column, Column]:
    """Zero-based start and length of segment ``i`` (1-based) of ``k+1`` even
    segments of a string of ``length``; the longer segments come last."""
    parts = k + 1
    base = F.floor(length / parts).cast("int")
    extra = (length % parts).cast("int")
    short = parts - extra
    start = (i - 1) * base + F.greatest(i - 1 - short, F.lit(0))
    size = base + F.when(i > short, 1).otherwise(0)
    return start.cast("int"), size.cast("int")


def _positions(start: Column, size: Column, length: Column, delta: Column, k: Column, i: Column) -> Column:
    """Where a string of ``length`` may hold segment ``i`` of one that is ``delta`` shorter."""
    lo = F.greatest(start - (i - 1), start + delta - (k + 1 - i), F.lit(0))
    hi = F.least(start + (i - 1), start + delta + (k + 1 - i), length - size)
    return F.when(i == 0, F.array(F.lit(0))).otherwise(_int_range(lo, hi))


def _segments_and_probes(texts: DataFrame, keys: Sequence[str], k: int | str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The strings with their ids, their segments, and the probes that look for segments of others.

    Segments and probes meet on ``_bucket``, a hash of the group, the length,
    the segment's number and its text.  Strings are named by a hash too, so the
    shuffles stay narrow.  A hash shared by two texts merely adds candidates,
    which the distance check then settles.  A string shorter than ``k+1`` is a single empty
    segment 0 that every string at most ``k`` longer probes.
    """
    kcol = F.lit(k) if isinstance(k, int) else F.col(k)
    base = texts.select(*keys, F.col(text).alias("_t"), kcol.cast("int").alias("_k")).withColumns(
        {"_len": F.char_length("_t"), "_id": F.xxhash64(*keys, F.col("_t"))}
    )
    long_enough = F.col("_len") >= F.col("_k") + 1

    # Segments: k+1 non-empty parts of a long string, or segment 0 of a short one.
    def bucket(piece: Column) -> Column:
        return F.xxhash64(*keys, "_la", "_i", F.when(F.col("_i") == 0, F.lit("")).otherwise(piece)).alias("_bucket")

    seg = base.withColumn("_la", F.col("_len")).withColumn(
        "_i", F.explode(F.when(long_enough, F.sequence(F.lit(1), F.col("_k") + 1)).otherwise(F.array(F.lit(0))))
    )
    start, size = _segment(F.col("_len"), F.col("_k"), F.col("_i"))
    segments = seg.select(bucket(F.substring("_t", start + 1, size)), F.col("_id").alias("_rid"))

    # Probes of every string s for each r with |s| - k <= |r| <= |s|: the
    # substrings at the positions Pass-Join allows, or segment 0 when r is short.
    probe = base.withColumn(
        "_la", F.explode(_int_range(F.greatest(F.col("_len") - F.col("_k"), F.lit(0)), F.col("_len")))
    )
    probe = probe.withColumn(
        "_i",
        F.explode(
            F.when(F.col("_la") >= F.col("_k") + 1, F.sequence(F.lit(1), F.col("_k") + 1)).otherwise(F.array(F.lit(0)))
        ),
    )
    p_start, p_size = _segment(F.col("_la"), F.col("_k"), F.col("_i"))
    probe = probe.withColumns({"_p": p_start, "_l": p_size, "_delta": F.col("_len") - F.col("_la")})
    positions = _positions(F.col("_p"), F.col("_l"), F.col("_len"), F.col("_delta"), F.col("_k"), F.col("_i"))
    probes = probe.withColumn("_pos", F.explode(positions)).select(
        bucket(F.substring("_t", F.col("_pos") + 1, F.col("_l"))),
        F.col("_id").alias("_sid"),
        ((F.col("_delta") == 0) & ((F.col("_i") == 0) | (F.col("_pos") == F.col("_p")))).alias("_is_own"),
    )
    return base, segments, probes


def _verified(base: DataFrame | None, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Those of the candidates ``_rid, _sid`` that are within distance ``_k``, as ``a < b`` with ``distance``.

    Without ``base``, ``pairs`` holds the texts ``_r, _s`` of one group and may give a pair more than once.
    """
    if base is not None:
        once = pairs.filter("_rid <> _sid").select(F.least("_rid", "_sid").alias("_rid"), F.greatest("_rid", "_sid").alias("_sid")).distinct()
        with_r = once.join(base.select(*keys, "_k", F.col("_id").alias("_rid"), F.col("_t").alias("_r")), "_rid")
        with_s = with_r.join(base.select(F.struct(*keys, F.lit(0)).alias("_group"), F.col("_id").alias("_sid"), F.col("_t").alias("_s")), "_sid")
        pairs = with_s.filter(F.struct(*keys, F.lit(0)) == F.col("_group"))
    distance = F.call_function("levenshtein", F.col("a"), F.col("b"), F.col("_k"))
    return (
        pairs.select(*keys, "_k", F.least("_r", "_s").alias("a"), F.greatest("_r", "_s").alias("b"))
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .select(*keys, "a", "b", F.col("distance").cast("int").alias("distance"))
    )


def similar_pairs(texts: DataFrame, keys: Sequence[str], k: int | str, text: str = "text") -> DataFrame:
    """Unordered pairs of distinct strings of one group within distance ``k``.

    ``texts`` holds distinct ``keys + [text]`` rows; ``k`` is an int or the
    name of a per-group integer column.  Returns ``keys``, ``a < b`` and
    ``distance``.
    """
    keys = list(keys)
    base, segments, probes = _segments_and_probes(texts, keys, k, text)
    return _verified(base, segments.join(probes, "_bucket").select("_rid", "_sid"), keys)


def similar_across(texts: DataFrame, others: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Pairs of a string of ``texts`` and one of ``others``, of one group and within distance ``k``.

    Both hold distinct ``keys + ['text']`` rows.  Returns ``keys, text, other,
    distance``; equal strings have distance 0.  Strings of one side are never
    compared with each other.
    """
    keys = list(keys)
    (own, own_segments, own_probes), (other, other_segments, other_probes) = (_segments_and_probes(side, keys, k, "text") for side in (texts, others))
    longer = other_segments.join(own_probes, "_bucket").select(F.col("_sid").alias("_own"), F.col("_rid").alias("_other"))
    shorter = own_segments.join(other_probes, "_bucket").select(F.col("_rid").alias("_own"), F.col("_sid").alias("_other"))
    with_own = longer.unionByName(shorter).distinct().join(own.select(*keys, F.col("_id").alias("_own"), F.col("_t").alias("text")), "_own")
    named = other.select(F.struct(*keys, F.lit(0)).alias("_group"), F.col("_id").alias("_other"), F.col("_t").alias("other"))
    pairs = with_own.join(named, "_other").filter(F.struct(*keys, F.lit(0)) == F.col("_group"))
    distance = F.call_function("levenshtein", F.col("text"), F.col("other"), F.lit(k))
    return pairs.select(*keys, "text", "other", distance.alias("distance")).filter("distance >= 0")


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _labels_within(strings: Column, k: Column) -> Column:
    """For each of a few ``strings`` the position of the first one it is connected to over strings within distance ``k``.

    The strings are taken one by one: each joins the groups of those before
    it that it is near to, which makes them one group.  ``strings`` are structs
    of a text ``v`` and its length ``_len``: lengths further apart than ``k``
    settle most pairs without measuring their distance.
    """

    def near(labels: Column, one: Column) -> Column:
        def is_near(label: Column, i: Column) -> Column:
            other = F.get(strings, i)
            return (F.abs(other["_len"] - one["_len"]) <= k) & (F.call_function("levenshtein", other["v"], one["v"], k) >= 0)

        return F.array_distinct(F.filter(labels, is_near))

    def joined(labels: Column, found: Column) -> Column:
        first = F.coalesce(F.array_min(found), F.size(labels))
        merged = F.transform(labels, lambda label: F.when(F.array_contains(found, label), F.array_min(found)).otherwise(label))
        return F.concat(F.when(F.size(found) > 1, merged).otherwise(labels), F.array(first))

    step = lambda labels, one: _computed_once(near(labels, one), lambda found: joined(labels, found))
    return F.aggregate(strings, F.array().cast("array<int>"), step)


def _small_groups(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``similar_groups`` of groups that have few strings, each group in a row of its own.

    Comparing takes long for the size of the data, so the groups are dealt to
    as many tasks as a shuffle may have, not to as few as would hold them.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.repartition(tasks, "_group").groupBy("_group", *keys)
    rows = dealt.agg(F.sort_array(F.collect_list(F.struct("v", "_w", F.char_length("v").alias("_len")))).alias("_all"), F.max("_k").alias("_k"))
    labels = _computed_once(F.col("_all"), lambda strings: F.transform(_labels_within(strings, F.col("_k")), lambda i: F.get(strings, i)["v"]))
    labelled = rows.select("_group", *keys, F.inline(F.arrays_zip("_all", labels.alias("label")))).select("_group", *keys, "_all.v", "_all._w", "label")
    return labelled.select(*keys, "v", "label", F.sum("_w").over(Window.partitionBy("_group", *keys, "label")).alias("size"))


def _narrowed(rows: DataFrame) -> DataFrame:
    """Deals the strings of each ``_bucket`` to smaller ones, by the segments that their ``_rest`` may share.

    Each row stands for a string that looks for others ``_delta`` shorter, and
    with ``_is_own`` also for one that is found.  ``_rest`` is what remains of
    it without the segments shared so far.  Two strings within distance ``_k``
    have such rests too, so they meet again in one of the new buckets.
    ``_last`` marks rests too short to be cut.
    """
    length, delta, k, i = F.char_length("_rest"), F.col("_delta"), F.col("_k"), F.col("_i")
    cut = rows.withColumn("_i", F.explode(F.when(length - delta > k, F.sequence(F.lit(1), k + 1)).otherwise(F.array(F.lit(0)))))
    start, size = _segment(length - delta, k, i)
    placed = cut.withColumns({"_p": start, "_l": F.when(i == 0, 0).otherwise(size)})
    placed = placed.withColumn("_pos", F.explode(_positions(F.col("_p"), F.col("_l"), length, delta, k, i)))
    piece = F.substring("_rest", F.col("_pos") + 1, F.col("_l"))
    return placed.withColumns(
        {
            "_bucket": F.xxhash64("_bucket", length - delta, "_i", piece),
            "_rest": F.concat(F.substring("_rest", F.lit(1), F.col("_pos")), F.substring("_rest", F.col("_pos") + F.col("_l") + 1, length)),
            "_is_own": F.col("_is_own") & ((i == 0) | (F.col("_pos") == F.col("_p"))),
            "_last": i == 0,
        }
    ).drop("_i", "_p", "_l", "_pos")


def _meetings(own: DataFrame, probing: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Pairs ``_r, _s`` of strings that share a bucket; ``columns`` of the first get the prefix ``_own``."""
    found = own.select("_bucket", *keys, F.col("v").alias("_r"), *[F.col(c).alias(f"_own{c}") for c in columns])
    return found.join(probing.select("_bucket", *keys, "_k", F.col("v").alias("_s"), *columns), ["_bucket", *keys])


def _links_between(met: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Links between strings of different ``groups`` (``v, label``) that share a bucket.

    Strings outside the bucket's largest group meet all others; those inside
    it never meet each other.  Where that would be too many comparisons, the
    bucket is narrowed first, as often as it takes.
    """
    rows = met.join(groups.select(F.xxhash64(*keys, "v").alias("_id"), F.xxhash64("label").alias("_label")), "_id")
    links = []
    while True:
        sizes = rows.groupBy("_bucket", "_label").agg(F.count(F.lit(1)).alias("_size"), F.max("_is_own").alias("_found"))
        tops = sizes.groupBy("_bucket").agg(
            F.max_by("_label", F.struct("_size", "_label")).alias("_top"), (F.sum("_size") - F.max("_size")).alias("_others"), F.max("_found").alias("_found")
        )
        tops = tops.filter("_found AND _others > 0").select("_bucket", "_top", "_others")
        mixed = rows.join(tops, "_bucket").withColumn("_in_top", F.col("_label") == F.col("_top")).drop("_top").checkpoint()
        direct = F.col("_last") | (2 * F.col("_others") <= PAIRS_EACH * F.col("_k"))
        probing = mixed.filter(direct)
        own = probing.filter("_is_own")
        outside = _meetings(own.filter("NOT _in_top"), probing, keys, "_label")
        inside = _meetings(own.filter("_in_top"), probing.filter("NOT _in_top"), keys, "_label")
        links.append(_verified(None, outside.unionByName(inside).filter("_label <> _own_label"), keys))
        crowded = mixed.filter(~direct).drop("_others", "_in_top")
        if crowded.isEmpty():
            return functools.reduce(DataFrame.unionByName, links)
        rows = _narrowed(crowded)


def similar_groups(texts: DataFrame, keys: Sequence[str], k: int | str, text: str = "text", weight: str | None = None) -> DataFrame:
    """``keys, v, label, size``: each string with the smallest one it is connected to over strings within distance ``k``.

    Strings are the same as for ``similar_pairs``, and so is the result, but
    no pairs are listed.  ``size`` is how many strings are connected, or the
    sum of their ``weight``.  Groups of up to ``6 * PAIRS_EACH`` strings are
    compared in one row each; see ``_large_groups`` for others.  ``texts`` is
    read twice, to count each group's strings; small and large groups are then
    taken from a written table.
    """
    keys = list(keys)
    ensure_checkpoint_dir(texts.sparkSession)
    kcol, wcol = F.lit(k) if isinstance(k, int) else F.col(k), F.lit(1) if weight is None else F.col(weight)
    texts = texts.select(*keys, F.col(text).alias("v"), kcol.cast("int").alias("_k"), wcol.cast("long").alias("_w"), F.xxhash64(*keys, F.lit(0)).alias("_group"))
    counted = written(texts.join(texts.groupBy("_group").agg(F.count(F.lit(1)).alias("_strings")), "_group"), "texts")
    few = F.col("_strings") <= 6 * PAIRS_EACH
    small = _small_groups(counted.filter(few), keys).checkpoint()
    many = counted.filter(~few).drop("_strings").checkpoint()
    if many.isEmpty():
        return small
    labelled = _large_groups(many, keys).join(many.select(*keys, "v", "_w"), [*keys, "v"]).checkpoint()
    sizes = labelled.groupBy(*keys, "label").agg(F.sum("_w").alias("size"))
    return small.unionByName(labelled.drop("_w").join(sizes, [*keys, "label"]))


def _large_groups(many: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, v, label`` of groups with many strings, most pairs of which are never looked at.

    All strings that hold a segment are first compared with up to ten of
    them, the pivots, which connects ``n`` similar strings by a multiple of
    ``n`` comparisons.  Where a segment has more strings than pivots, those
    that are still apart are compared after that.
    """
    names = many.select(*keys, "v")
    shorter = F.explode(F.sequence(F.lit(0), F.least(F.col("_k"), F.char_length("v")))).alias("_delta")
    whole = many.select(*keys, "v", "_k", F.xxhash64(*keys, "v").alias("_id"), F.col("_group").alias("_bucket"), F.col("v").alias("_rest"), shorter)
    probes = _narrowed(whole.withColumn("_is_own", F.col("_delta") == 0))
    # The smallest and largest id, over all and for each remainder by 4: few strings leave none over.
    own = F.when(F.col("_is_own"), F.col("_id"))
    some = [F.when(F.pmod(own, F.lit(4)) == rest, own) for rest in range(4)]
    pivots = F.array_distinct(F.array_compact(F.array(*[end(ids) for ids in (own, *some) for end in (F.min, F.max)])))
    buckets = probes.groupBy("_bucket").agg(pivots.alias("_pivots"), F.count(own).alias("_n"), F.count(F.lit(1)).alias("_rows"))
    met = probes.join(buckets.filter("_n > 0 AND _rows > 1").drop("_rows"), "_bucket")
    met = met.withColumns({"_is_pivot": F.expr("_is_own AND array_contains(_pivots, _id)"), "_crowded": F.expr("_n > size(_pivots)")}).drop("_pivots", "_n").checkpoint()
    to_pivots = _verified(None, _meetings(met.filter("_is_pivot"), met, keys, "_id").filter("_id <> _own_id"), keys)
    groups = connected_components(names, to_pivots, keys).checkpoint()
    crowded = met.filter("_crowded").drop("_crowded", "_is_pivot")
    if crowded.isEmpty():
        return groups
    between = _links_between(crowded, groups, keys)
    a, b = (groups.select(*keys, F.col("v").alias(end), F.col("label").alias(f"_{end}")) for end in "ab")
    joined = between.join(a, [*keys, "a"]).join(b, [*keys, "b"]).select(*keys, F.col("_a").alias("a"), F.col("_b").alias("b")).distinct().checkpoint()
    if joined.isEmpty():
        return groups
    merged = connected_components(groups.select(*keys, F.col("label").alias("v")).distinct(), joined, keys)
    return groups.join(merged.select(*keys, F.col("label").alias("_merged"), F.col("v").alias("label")), [*keys, "label"]).select(*keys, "v", F.col("_merged").alias("label"))


def _is_settled(edges: DataFrame, keys: Sequence[str]) -> bool:
    """True once every vertex has one parent and no parent has a parent itself."""
    ends = edges.select(*keys, F.explode(F.array(*[F.struct(F.col(c).alias("x"), F.lit(up).alias("up")) for c, up in (("v", 1), ("u", 0))])).alias("e"))
    roles = ends.groupBy(*keys, F.col("e.x").alias("x")).agg(F.sum("e.up").alias("parents"), F.min("e.up").alias("leaf"))
    return roles.filter((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("leaf") == 0))).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label of every vertex: the smallest vertex of its component.

    ``vertices`` has ``keys + ['v']`` (distinct); ``edges`` has
    ``keys + ['a', 'b']``.  Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which link each vertex to the smallest one it can
    see, until only stars are left.  The number of rounds grows with the
    logarithm of the longest chain, not with its length, so there is no limit
    on rounds.  Neighbours are reduced to their minimum before a shuffle and
    joined back, never gathered, so a vertex may have any number of them.
    """
    keys = list(keys)
    ensure_checkpoint_dir(vertices.sparkSession)
    # Each edge runs from the larger vertex v to the smaller u.
    tree = (
        edges.select(*keys, F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .filter(F.col("v") != F.col("u"))
        .distinct()
        .checkpoint(eager=True)
    )
    while not _is_settled(tree, keys):
        # Large star: the larger neighbours of u move to the smallest vertex next to u.
        above = tree.groupBy(*keys, F.col("v").alias("u")).agg(F.min("u").alias("m"))
        large = tree.join(above, keys + ["u"], "left").select(*keys, "v", F.coalesce("m", "u").alias("u")).distinct()
        # Small star: v and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy(*keys, "v").agg(F.min("u").alias("m"))
        moved = large.join(lowest, keys + ["v"]).filter(F.col("u") != F.col("m")).select(*keys, F.col("u").alias("v"), F.col("m").alias("u"))
        tree = lowest.withColumnRenamed("m", "u").unionByName(moved).distinct().checkpoint(eager=True)
    return vertices.select(*keys, "v").join(tree, keys + ["v"], "left").select(*keys, "v", F.coalesce("u", "v").alias("label"))
