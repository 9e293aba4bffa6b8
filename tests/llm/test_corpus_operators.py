"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows, ties, and columns whose
names clash with those that the operators use.
"""

import random
import re
import tracemalloc
from base64 import b64encode, encodebytes
from collections import Counter
from urllib.parse import quote
from zlib import compress

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm.byte_bpe import Block, _encoding, decode, encode, read_ranks
from pricetrail.llm.components import components
from pricetrail.llm.exact_dedup import dedupe_exact
from pricetrail.llm.mixing import mix_sources
from pricetrail.llm.near_dedup import PARITY_WORDS, PrefixJoin, near_duplicates, parity
from pricetrail.llm.personal_data import PATTERNS, find_personal_data, find_spans, sanitise
from pricetrail.llm.queries import page_verdicts
from pricetrail.llm.secrets import PART_BYTES, find_secrets, hidden
from pricetrail.llm.substring_dedup import FILTER_BITS, _in_filter, _places, remove_repeated_passages
from pricetrail.llm.toxicity import learn_toxicity, score_toxicity
from pricetrail.llm.url_rules import apply_url_rules

SCHEMA = "doc_id long, text string, lang string, source string, id int, at string, n int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "né", "to", "Ri"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def texts() -> list[str | None]:
    base, long = prose(1, 120), prose(2, 6000)
    near = base.copy()
    near[60] = "other"
    return [
        None, "", " \n\t ", "one", "one two", "One TWO", " ".join(base), " ".join(base), " ".join(near), " ".join(long),
        "\n".join([" ".join(base[:50]), "x\x1cy", " ".join(base[:50])]), "a a a a a a a a a a a a a a a a a a a a a a a", "é" * 3000,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], 1, "x", 5, "no") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").sortWithinPartitions("doc_id")


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_copies_keep_the_largest_id(docs, none):
    group = Counter(t or "" for t in texts())
    last = {t or "": i for i, t in enumerate(texts())}
    want = {i: (last[t or ""], group[t or ""], last[t or ""] == i) for i, t in enumerate(texts())}
    assert by_id(dedupe_exact(docs), "keep_id", "group_size", "kept") == want
    assert dedupe_exact(none).count() == 0


def test_equal_digests_of_different_texts_are_told_apart(docs):
    from pyspark.sql import functions as F

    weak = dedupe_exact(docs, digest=lambda text: (F.length(text) % 2).cast("string"))
    assert by_id(weak, "keep_id", "group_size") == by_id(dedupe_exact(docs), "keep_id", "group_size")


def test_near_copies_match_all_pairs(docs, none):
    sets = []
    for t in texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 90 * len(x | y):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    found = near_duplicates(docs, shingle=3, percent=90)
    assert by_id(found, "n_shingles", "component_id") == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates(none).count() == 0


def test_only_sets_that_may_be_similar_are_paired(spark):
    rng = np.random.default_rng(3)
    sets = {i: rng.integers(0, 1 << 63, 200, np.uint64) for i in range(1, 30)}
    sets[40] = np.append(sets[1][:-2], rng.integers(0, 1 << 63, 2, np.uint64))
    rows = [(7, 200, i, 40 if i == 40 else 1, parity(s).tolist()) for i, s in sets.items()]
    member = spark.createDataFrame(rows, "group long, n long, id long, component long, parity array<long>")
    every, some = (F.array(*(f(F.col("parity")[i]) for i in range(PARITY_WORDS))) for f in (F.bit_and, F.bit_or))
    cells = member.groupBy("group", "n", "component").agg(every.alias("every"), some.alias("some"))
    columns = "group long, component long, other_group long, other_component long"
    join = PrefixJoin(member.withColumn("text", F.lit("")), 3, 90, "id", "text")
    for pair, expected in (((7, 1, 7, 40), (1, 40)), ((7, 40, 7, 1), (40, 1))):
        found = join.sets_of(spark.createDataFrame([pair], columns), member, cells)
        assert [tuple(r) for r in found.collect()] == [expected]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 99), (99, 90)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(99, 90)}


def test_mix_meets_targets_and_reruns_agree(spark, none):
    rows = [(i, "w " * (i % 7), None, "big" if i % 3 else None, 1, "x", 5, "no") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), (None, 9.0)], "source string, weight double")
    mixed = mix_sources(docs, weights).collect()
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(5), weights).collect())
    sizes = Counter()
    taken = Counter()
    for r in mixed:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        assert r["times"] <= 3
    total = sum(sizes.values())
    want = {None: min(3 * sizes[None], 0.9 * total)}
    want["big"] = total - want[None]
    assert all(abs(taken[s] - want[s]) <= 6 for s in want)
    assert mix_sources(none, weights).count() == 0


def test_ids_equal_the_reference_encoder_and_decode_back(stored, none):
    ranks = read_ranks()
    coded = decode(encode(stored, ranks), ranks)
    reference = _encoding(ranks)
    want = {i: (reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts())}
    assert {k: (v[0], bytes(v[1])) for k, v in by_id(coded, "ids", "decoded").items()} == want
    assert encode(none, ranks).count() == 0


def test_a_block_of_texts_takes_a_few_times_the_memory_of_its_text():
    text = " ".join(f"word{i % 5000} é{i % 7}" for i in range(500_000)).encode()
    at = np.array([0, *(i + 1 for i in range(len(text) - 1) if i % 4000 == 0 and text[i : i + 1] == b" "), len(text)])
    tracemalloc.start()
    try:
        block = Block(np.frombuffer(text, np.uint8), at)
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    words = list(block.words())
    assert b"".join(words[i] for i in block.numbers) == text
    assert held < 4 * len(text) and most < 12 * len(text)


def test_repeated_passages_match_brute_force(docs, none):
    words = [WORD.findall(t or "") for t in texts()]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert by_id(remove_repeated_passages(docs), "n_words", "n_removed", "kept") == want
    assert remove_repeated_passages(none).count() == 0


def test_toxic_words_are_learnt_and_found(spark, none):
    rows = [(i, " ".join(prose(i, 60) + ["vile"] * (i % 4 == 0)), None, None, 1, "x", 5, "no") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, 1, "x", 5, "no")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scores = by_id(score_toxicity(docs, model), "score")
    held = range(200, 400)
    assert sum((scores[i][0] >= 0.3) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert 0 <= scores[900][0] < 0.3
    assert score_toxicity(none, learn_toxicity(none, labels)).count() == 0


def test_longest_url_rule_wins(spark):
    urls = ["https://a.Example.org/es/1?x", "http://example.org/en/12", "http://x.org/es/", "http://b.com/de", "http://org/", None, "none",
            "http://notexample.org/es/", "http://example.org:80/es/", "http://example.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")],
        "host string, path string, verdict string",
    )
    found = {r["page_id"]: r["rule"] for r in apply_url_rules(pages, rules, default="block").collect()}
    assert found == dict(enumerate(["example.org/es/", "example.org/en/1", "org/", None, "org/", None, None, "org/", None, None]))
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).filter("rule is null and verdict = 'allow'").count() == len(urls)


def test_pages_get_the_verdict_of_their_longest_rule(spark, tmp_path):
    expected = {
        "http://x.org/": "allow", "http://a.example.org/es/1": "block", "http://example.org/en/12": "block",
        "http://example.org/en/2": "allow", "http://b.com/fr/": "allow", "http://b.com/de/x": "block", "http://c.net/": "allow",
    }
    spark.createDataFrame(list(enumerate(expected)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r["page_id"]: r["verdict"] for r in page_verdicts(spark, str(tmp_path)).collect()} == dict(enumerate(expected.values()))


def test_secrets_in_nested_layers(spark, none):
    secret = "password=hunter22x"  # made up for the test
    packed = b64encode(compress(secret.encode() * 3)).decode()
    cases = ["no", secret, "x " + quote(b64encode(secret.encode()).decode() + "=&"), f"é {packed}", "".join(f"\\u{ord(c):04x}" for c in secret), None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: (len(r["plain"]), [(s["start"], s["end"]) for s in r["hidden"]]) for r in find_secrets(docs).collect()}
    assert found[0] == found[5] == (0, [])
    assert found[1][0] == 1
    assert found[3] == (0, [(2, 2 + len(packed))])
    assert found[2][1] and found[4] == (0, [(0, len(cases[4]))])
    assert find_secrets(none).count() == 0


def test_unreadable_bytes_hide_no_secret():
    secret = "password=hunter22x"  # made up for the test
    escaped = secret.replace("=", "%3D")
    for before in ("?q=caf%E9&", "http://a.com/%E9\nhttp://b.com/?", "%00%1B[0m"):
        assert hidden(before + escaped) == [(len(before), len(before + escaped), "assign")]
    for data in (f"\x1b[31m{secret}\x1b[0m", f"a\0\0\0{secret}\0\0", f"\u3000{secret}\u200b"):
        packed = b64encode(compress(data.encode())).decode()
        assert hidden(packed) == [(0, len(packed), "assign")]


def test_secrets_far_into_compressed_data():
    secret = b"password=hunter22x"  # made up for the test
    for before in (PART_BYTES - 9, PART_BYTES + 5, 3 * PART_BYTES):
        packed = b64encode(compress(b" " * before + b64encode(secret) + b" " * 99)).decode()
        assert hidden(f"é {packed}") == [(2, 2 + len(packed), "assign")]


def test_secrets_in_wrapped_or_prefixed_code():
    secret = "password=hunter22x"  # made up for the test
    code = b64encode(secret.encode()).decode()
    for before in ("/download/", "/a/", "x-", "file_"):
        assert hidden(before + code) == [(0, len(before + code), "assign")]
    noise = " ".join(prose(3, 400))
    wrapped = encodebytes(compress(f"{noise} {secret}".encode())).decode().strip()
    for text in (wrapped, wrapped.replace("\n", "\r\n  "), wrapped.replace("\n", "\\n")):
        assert hidden(f"é {text}") == [(2, 2 + len(text), "assign")]
    for n in range(40, 58):  # the secret crosses the end of the first line
        text = encodebytes(b"." * n + secret.encode() + b"." * 60).decode()
        assert [s[2] for s in hidden(text)] == ["assign"]
    url = "http://a.com/?d=" + quote(compress(secret.encode()))
    assert [s[2] for s in hidden(url)] == ["assign"]


def test_personal_data_places(spark, none):
    from pyspark.sql import functions as F

    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(5)
    signs = ["a", "b.c", "@", ".", "_", "1", "12", ".3", "+4", " ", "-", "555 0100", "é"]
    cases = ["".join(rng.choices(signs, k=40)) for _ in range(300)] + [None, "", "1" * 50_000, "a." * 20_000 + "@b" + ".c" * 20_000]
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for kind, pattern in plain.items():
        got = by_id(docs.select("doc_id", find_spans(F.coalesce("text", F.lit("")), PATTERNS[kind], kind).alias("s")), "s")
        for i, text in enumerate(cases):
            want = [(m.start(), m.end()) for m in re.finditer(pattern, text or "")] if len(text or "") < 10**4 or kind == "email" else None
            assert want is None or [(s["start"], s["end"]) for s in got[i][0]] == want, (kind, text)
    card = spark.createDataFrame([(1, "n 4111 1111 1111 1111, 4111 1111 1111 1112")], "doc_id long, text string")
    found = find_personal_data(card).first()
    assert [(s["kind"], s["start"], s["end"]) for s in found["base"]] == [("card", 2, 21)]
    both = card.join(find_personal_data(card), "doc_id").select(sanitise(F.col("text"), F.col("base"))).first()[0]
    assert both == "n [card], 4111 1111 1111 1112"
    assert find_personal_data(none).count() == 0


def test_terms_that_reveal_a_value_are_marked_everywhere(spark):
    # The name and the address are made up for the test.
    signature = "ba to Quell|\\E(x desk zq@example.com"
    rows = [" ".join(prose(i, 60)) for i in range(300)]
    for i in range(8):
        rows[i] = f"Quell|\\E(x {rows[i]} {signature}"
    rows[20] += " Quell|\\E(x"
    rows[21] += " Quell|\\E(xy"
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(find_personal_data(docs), "terms")
    for i, text in enumerate(rows):
        want = [m.span() for m in WORD.finditer(text) if m[0] in ("Quell|\\E(x", "desk")]
        assert [(s["start"], s["end"]) for s in found[i][0]] == want


def test_signatures_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        for changed in (0, 1, 30):
            x = rng.integers(0, 1 << 63, size, np.uint64)
            y = np.concatenate([x[changed:], rng.integers(0, 1 << 63, changed, np.uint64)])
            differ = sum(int(w).bit_count() for w in (parity(x) ^ parity(y)).view(np.uint64))
            assert differ <= len(np.setxor1d(x, y))


def test_listed_secrets_are_in_order_of_start_and_kind(spark, tmp_path):
    from pricetrail.llm.queries import secret_spans

    # Invented credentials, written in one piece of base64 so that all their spans start together.
    code = b64encode(b"AKIA" + b"Q" * 20 + b" password=hunter22x " + b"0a" * 14).decode()
    spark.createDataFrame([(1, f"see {code}")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spans = secret_spans(spark, str(tmp_path)).first()["spans"].split(",")
    assert [s.split(":")[0] for s in spans] == ["assign", "access", "hex"]


def test_passage_filters_are_filled_evenly_and_hold_few_others():
    # An anchor is the least of two dozen names or so.
    anchors = np.random.default_rng(5).integers(0, 1 << 64, (200_000, 24), np.uint64).min(1)
    inside, others = anchors[:100_000], anchors[100_000:]
    eighths = np.bincount(_places(inside)[0] >> (FILTER_BITS - 3), minlength=8)
    assert eighths.max() < 1.1 * eighths.min()
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for place in _places(inside):
        np.bitwise_or.at(table, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
    assert _in_filter(table, inside).all() and not _in_filter(table, others).any()
