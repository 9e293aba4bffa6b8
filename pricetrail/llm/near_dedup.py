"""Near-duplicate documents: a grouped prefix join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.bit_filter import is_set, slot_filter, slots
from pricetrail.llm.components import components
from pricetrail.llm.storage import settle
from pricetrail.llm.words import find_words, mix, signed, windows
from pricetrail.session import ship_package

#: Bits of the filters that name common shingles and documents to compare: 2 MB and 16 MB, whatever the corpus.
COMMON_BITS = 24
CHOSEN_BITS = 27
#: Prefixes hold so many bits of a shingle's name; chance matches only mean one more comparison.
TOKEN_BITS = 40
#: A shingle is common when its slot has this many times the usual load, and this many more.
COMMON_TIMES, COMMON_MORE = 4, 64
#: Token lists use so many different leaders for the first links.
LEADERS = 4
#: Text whose shingles are named at a time.
SET_BYTES = 1 << 19
#: Bits of a set's signature, in words of 64.
PARITY_BITS = 512
PARITY_WORDS = PARITY_BITS // 64


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted names; one for a whole shorter text, none without words."""
    for words in find_words(column, lower=True, slice_bytes=SET_BYTES):
        names = words.windows(shingle)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= shingle:
                yield np.unique(names[a : b - shingle + 1])
            elif b > a:
                yield windows(words.hash[a:b], b - a)
            else:
                yield names[:0]


def parity(s: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """A signature of a set: whether an even or odd number of its shingles falls in each of `bits` slots.

    Two sets' signatures differ in a slot only if the sets do, so they differ in at most as many
    slots as there are shingles that just one of the sets has.
    """
    odd = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def odd_slots(x: pa.Buffer, y: pa.Buffer) -> int:
    """In how many slots two signatures differ; the longer one is folded to the other's length, a power of two like its own."""
    x, y = sorted((np.frombuffer(v, np.uint64) for v in (x, y)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def prefix_length(n: int, percent: int) -> int:
    """Similar sets share a shingle among so many first ones of each, in any one order."""
    return n * (100 - percent) // 100 + 1


class PrefixJoin:
    """Similar documents by the share of shingles they have in common (`percent` of the union)."""

    def __init__(self, docs: DataFrame, shingle: int, percent: int, id_col: str, text_col: str):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        self.shingle, self.percent = shingle, percent
        self.rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def common_shingles(self) -> np.ndarray:
        """Which slots of shingle names hold far more documents than others."""
        shingle, percent = self.shingle, self.percent

        def first_slots(batches):
            for batch in batches:
                found = [slots(s[: 2 * prefix_length(len(s), percent)], COMMON_BITS) for s in _sets(batch.column(0), shingle)]
                common, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
                yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(counts)], ["slot", "n"])

        loads = self.rows.select("text").mapInArrow(first_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
        loads = settle(loads, "shingle_loads")
        usual = (loads.agg(F.sum("n")).first()[0] or 0) / (1 << COMMON_BITS)
        return slot_filter(loads.filter(F.col("n") > COMMON_TIMES * usual + COMMON_MORE), COMMON_BITS)

    def sets(self) -> DataFrame:
        """Each document's number of shingles, a name for the set, its prefix and its signature.

        Shingles are ordered by name, common ones last, so passages that many
        documents share seldom are in a prefix.
        """
        common = self.spark.sparkContext.broadcast(self.common_shingles())
        shingle, percent = self.shingle, self.percent

        def describe(batches):
            for batch in batches:
                sizes, names, first, odd = [], [], [], []
                for s in _sets(batch.column(1), shingle):
                    late = is_set(common.value, slots(s, COMMON_BITS))
                    sizes.append(len(s))
                    odd.append(parity(s))
                    names.append((int(mix(s).sum()), int(mix(s ^ np.uint64(0x5BD1E995)).sum())))
                    ordered = np.concatenate([s[~late], s[late]])[: prefix_length(len(s), percent)]
                    first.append(signed(ordered >> np.uint64(64 - TOKEN_BITS)))
                ends = np.cumsum([0] + [len(f) for f in first]).astype(np.int32)
                name = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
                flat, slots_of = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, odd))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.array(sizes, np.int64)),
                        *(pa.array(np.ascontiguousarray(name[:, i])) for i in (0, 1)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(odd) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(slots_of)),
                    ],
                    ["id", "n", "name", "name2", "prefix", "parity"],
                )

        return self.rows.mapInArrow(describe, "id long, n long, name long, name2 long, prefix array<long>, parity array<long>")

    def full_sets(self, ids: DataFrame) -> DataFrame:
        """The whole sets of the documents `id`, and perhaps of a few others, with their sizes and long signatures."""
        slot = F.shiftrightunsigned(F.xxhash64("id"), 64 - CHOSEN_BITS)
        chosen = self.spark.sparkContext.broadcast(slot_filter(ids.select(slot.alias("slot")).distinct(), CHOSEN_BITS))
        shingle = self.shingle

        def find(batches):
            for batch in batches:
                batch = batch.filter(pa.array(is_set(chosen.value, batch.column(1).to_numpy())))
                sizes, odd, sets = [], [], []
                for s in _sets(batch.column(2), shingle):
                    sizes.append(len(s))
                    odd.append(parity(s, max(PARITY_BITS, 4 << len(s).bit_length())).tobytes())
                    sets.append(s.tobytes())
                columns = [pa.array(sizes, pa.int64()), pa.array(odd, pa.binary()), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "odd", "full"])

        found = self.rows.select("id", slot.alias("slot"), "text").mapInArrow(find, "id long, n long, odd binary, full binary")
        return settle(found, "sets_to_compare")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs `a`, `b` of documents whose whole sets are similar enough.

        Long signatures, a tenth of the sets' size, first tell apart most that are not.
        """
        pairs = settle(pairs, "pairs_to_compare")
        full = self.full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
        percent = self.percent

        def sides(pairs: DataFrame, *columns: str) -> DataFrame:
            for side in ("a", "b"):
                pairs = pairs.join(full.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
            return pairs.select("a", "b", *(f"{c}_{side}" for c in columns for side in ("a", "b")))

        def tell_apart(batches):
            for batch in batches:
                differ = np.array([odd_slots(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))], np.int64)
                both = batch.column(4).to_numpy() + batch.column(5).to_numpy()
                yield batch.select([0, 1]).filter(pa.array(differ * (100 + percent) <= both * (100 - percent)))

        def compare(batches):
            for batch in batches:
                similar = []
                for x, y in zip(batch.column(2), batch.column(3)):
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    similar.append(100 * both >= percent * (len(x) + len(y) - both))
                yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

        likely = settle(sides(pairs, "odd", "n").mapInArrow(tell_apart, "a long, b long"), "likely_pairs")
        return settle(sides(likely, "full").mapInArrow(compare, "a long, b long"), "links")

    def same_group(self, member: DataFrame) -> DataFrame:
        """Pairs of components (`component`, `other_component`) that may have similar sets in one `group`.

        Sets of a group have the same size and prefix. They are taken by their shingles that are rarest
        in the group instead: similar sets share one of the first ones, in this order too.
        """
        # Different sets of `n` shingles have `n - 1` of `n + 1` in common at most.
        member = member.filter(F.col("n") * (100 - self.percent) >= 100 + self.percent)
        several = member.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        member = settle(member.join(several.select("group"), "group", "left_semi").select("group", "n", "id", "component"), "open_members")
        full = self.full_sets(member.select("id")).select("id", "full")

        def names(batches):
            for batch in batches:
                sets = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(3)]
                owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                token = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([*batch.select([0, 1, 2, 4]).take(owner).columns, token], ["group", "n", "id", "component", "token"])

        each = member.join(full, "id").select("group", "n", "id", "full", "component")
        each = each.mapInArrow(names, "group long, n long, id long, component long, token long")
        each = settle(each, "group_shingles")
        uses = each.groupBy("group", "token").agg(F.count("*").alias("uses"))
        # A shingle that one set has cannot be shared, but it takes a place.
        by_rarity = F.array_sort(F.collect_list(F.struct("uses", "token", "component")))
        first = each.join(uses, ["group", "token"]).groupBy("group", "n", "id").agg(by_rarity.alias("all"))
        first = first.select("group", F.explode(F.slice("all", F.lit(1), self.short_prefix(F.col("n")).cast("int"))).alias("one"))
        first = settle(first.filter("one.uses > 1").select("group", "one.token", "one.component").distinct(), "rare_in_group")
        other = first.select("group", "token", F.col("component").alias("other_component"))
        return first.join(other, ["group", "token"]).filter("component < other_component").select("group", "component", "other_component").distinct()

    def close(self, n: Column, m: Column) -> Column:
        """Sets of these sizes can be similar."""
        return 100 * F.least(n, m) >= self.percent * F.greatest(n, m)

    def may_agree(self, x: str, y: str) -> Column:
        """Two cells can hold similar sets, by their sizes and signatures.

        A cell's sets have all bits of `every` set and none outside `some`; slots between the two tell nothing.
        """

        def told_apart(i: int) -> Column:
            every_x, some_x, every_y, some_y = (F.col(f"{side}.{bits}")[i] for side in (x, y) for bits in ("every", "some"))
            return F.bit_count(every_x.bitwiseAND(F.bitwise_not(some_y)).bitwiseOR(every_y.bitwiseAND(F.bitwise_not(some_x))))

        differ = sum(map(told_apart, range(PARITY_WORDS)), F.lit(0))
        return differ * (100 + self.percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - self.percent)

    def sets_of(self, pairs: DataFrame, member: DataFrame, cells: DataFrame) -> DataFrame:
        """The sets `a`, `b` that may be similar in each pair of cells (`group`, `component` and the same as `other_`).

        A set of the first cell is told apart from the other cell as a whole before it meets the sets in it.
        """
        bits = F.struct("n", F.col("parity").alias("every"), F.col("parity").alias("some"))
        other = {"group": "other_group", "component": "other_component"}
        cell = cells.select("group", "component", F.struct("n", "every", "some").alias("cell")).withColumnsRenamed(other)
        first = member.select(F.col("group").alias("of_group"), F.col("component").alias("of_component"), F.col("id").alias("a"), bits.alias("x"))
        second = member.select("group", "component", F.col("id").alias("b"), bits.alias("y")).withColumnsRenamed(other)
        own = (F.col("group") == F.col("of_group")) & (F.col("component") == F.col("of_component"))
        one = pairs.join(cell, [*other.values()]).join(first, own & self.may_agree("x", "cell")).select(*other.values(), "a", "x")
        return one.join(second, [*other.values()]).filter(self.may_agree("x", "y")).select("a", "b")

    def short_prefix(self, n: Column) -> Column:
        """So long a prefix is enough for the smaller set of a pair: the larger one shares more than its size asks for."""
        return F.floor(n * (100 - self.percent) / (100 + self.percent)) + 1

    def long_prefix(self, n: Column) -> Column:
        return F.floor(n * (100 - self.percent) / 100) + 1

    def enough_left(self, x: str, y: str) -> Column:
        """From a shared shingle's places on, both sets are large enough to be similar. The first one that similar sets share is so placed."""
        left = F.least(*(F.col(f"{side}.n") - F.col(f"{side}.place") for side in (x, y)))
        return left * (100 + self.percent) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * self.percent

    def shared_needed(self, n: Column, m: Column) -> Column:
        """So many shingles must two prefixes share: what is missing may follow only one of them."""
        after = F.greatest(n - self.long_prefix(n), m - self.long_prefix(m))
        return (n + m) * self.percent / (100.0 + self.percent) - after - 1


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    Two documents link when the shingles they share are at least `percent` of those
    that either has. Words are lower-cased (A-Z); a text shorter than a shingle is
    one shingle. Returns one row per input row: the id, `n_shingles` and
    `component_id`, the smallest id reachable by links. Ids are whole numbers.

    Texts that are null or have no words link with nothing. Rows that repeat an id
    count as linked. An empty input gives an empty result; other columns are ignored.

    Equal sets are first reduced to one. Sets with equal prefix and size form a
    group, and groups meet by the shingles of their prefixes. All members are
    linked to a few leaders first; after that, only groups or members in different
    components are still compared, so a large group of near copies does not need
    all its pairs, and no link between components is missed.
    """
    join = PrefixJoin(docs, shingle, percent, id_col, text_col)
    sets = settle(join.sets(), "shingle_sets")
    single = sets.filter("n > 0").groupBy("name", "name2", "n").agg(F.min(F.struct("id", "prefix", "parity")).alias("one"))
    single = single.select("name", "name2", "n", "one.*").withColumn("group", F.xxhash64("n", "prefix"))
    single = settle(single, "distinct_sets")

    # First links: each member to its group's leader, and each group to leaders of its prefix shingles.
    groups = single.groupBy("group", "n").agg(F.min("id").alias("leader"), F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    groups = settle(groups, "prefix_groups")
    inner = single.join(groups.filter("members > 1").select("group", "leader"), "group").select(
        F.col("id").alias("a"), F.col("leader").alias("b")
    )
    tokens = groups.select("leader", "n", F.posexplode("prefix").alias("place", "token"))
    twice = tokens.groupBy("token").agg(F.count("*").alias("size")).filter("size > 1").select("token")
    tokens = settle(tokens.join(twice, "token", "left_semi"), "shared_tokens")
    first = F.min(F.struct(F.xxhash64("leader", F.pmod("token", F.lit(LEADERS))), F.col("leader").alias("b"), "n")).alias("first")
    outer = (
        tokens.join(tokens.groupBy("token").agg(first), "token")
        .filter(join.close(F.col("n"), F.col("first.n")) & (F.col("leader") != F.col("first.b")))
        .select(F.col("leader").alias("a"), "first.b")
        .distinct()
    )
    for side in ("a", "b"):
        columns = [F.col("leader").alias(side), F.col("n").alias(f"n_{side}"), F.col("prefix").alias(f"prefix_{side}")]
        outer = outer.join(groups.select(columns), side)
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    outer = outer.filter(shared >= join.shared_needed(F.col("n_a"), F.col("n_b"))).select("a", "b")
    links = join.verified(inner.union(outer).filter("a <> b").distinct())
    known = components(links)

    # What is left: groups, or members of one group, that are not in the same component yet.
    member = single.join(known, F.col("id") == F.col("node"), "left").select(
        "group", "n", "id", F.coalesce("component", "id").alias("component"), "parity"
    )
    member = settle(member, "set_components")
    every, some = (F.array(*(f(F.col("parity")[i]) for i in range(PARITY_WORDS))) for f in (F.bit_and, F.bit_or))
    of_component = member.groupBy("group", "n", "component").agg(every.alias("every"), some.alias("some"))
    cells = of_component.join(groups.select("group", "leader"), "group")
    cells = tokens.select("leader", "token", "place").join(cells, "leader").drop("leader")
    mixed = cells.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    cells = settle(cells.join(mixed.select("token"), "token", "left_semi"), "open_cells")
    # The smaller set of a pair needs only its short prefix, which for near copies
    # just under the limit holds what they alone have: they do not meet at all.
    x, y = cells.filter(F.col("place") < join.short_prefix(F.col("n"))).alias("x"), cells.alias("y")
    smaller = F.struct("x.n", "x.component") < F.struct("y.n", "y.component")
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component")) & smaller
    pairs = (
        x.join(y, meet & join.close(F.col("x.n"), F.col("y.n")) & join.enough_left("x", "y") & join.may_agree("x", "y"))
        .select("x.group", "x.component", "y.group", "y.component")
        .toDF("group", "component", "other_group", "other_component")
    )
    inside = join.same_group(member)
    pairs = pairs.union(inside.select("group", "component", "group", "other_component")).distinct()
    expanded = join.sets_of(pairs, member, of_component)
    late = join.verified(expanded.distinct())
    if not late.isEmpty():
        known = components(links.union(late))

    final = single.join(known, F.col("id") == F.col("node"), "left").select(
        "name", "name2", "n", F.coalesce("component", "id").alias("component")
    )
    return sets.drop("prefix", "parity").join(final, ["name", "name2", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
