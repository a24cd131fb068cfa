"""Corpus operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

from tallybook.llm import (
    decontamination,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    quality,
    queries,
    repeated_passages,
    secrets,
    sentencepieces,
    web_archives,
)
from tallybook.sources.tables import new_output_dir

SCHEMA = "doc_id long, text string, lang string, keeper string, value string"
PASSAGE = " ".join(f"shared{i} passage" for i in range(40))
LINE = "This long line stands in many documents."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, blank, long, repeated and ordinary ones."""
    plain = [" ".join(f"w{(i * 7 + j * j) % 97}x{j % (i + 3)}" for j in range(60 + i)) for i in range(12)]
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "One"), (5, "One"), (5, "One"), (None, "No id\n" + LINE),
        *[(10 + i, f"{t}\n{LINE}\n end {i}") for i, t in enumerate(plain)],
        (30, f"start {PASSAGE} end"), (31, f"Ünïcode ß {PASSAGE} other"), (32, plain[0] + " more"), (33, plain[0] + " more"),
        (34, "ha " * 4000), (35, "漢字 \U0001f600 text\r\n\r\nWARC/1.1"),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    kept = "".join(c if ord(c) >= 0x80 or c.isalnum() else " " for c in lower(text or ""))
    return [w for w in kept.split(" ") if w]


def test_line_dedup(documents, nothing, texts):
    rows = line_dedup.drop_repeated_lines(documents).collect()
    assert len(rows) == len(texts)
    keeps = [r.doc_id for r in rows if LINE in (r.text or "")]
    assert keeps == [21]  # the largest id; the row without id loses the line too
    assert sum(r._n_dropped for r in rows) == 12
    assert {r.doc_id: r.text for r in rows}[3] == " \t\n "
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_line_runs_compact(spark):
    runs = line_dedup.LineRuns(spark, fan_in=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, f"{LINE}\nline number {i} of this document")], "doc_id long, text string"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [r.keeper for r in runs.repeated(3).collect()] == [4]


def test_benchmark_passages(spark, documents, nothing, texts):
    items = [(1, PASSAGE), (2, "one"), (2, "one"), (None, "漢字"), (3, None), (4, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row, (_, text) in zip(decontamination.find_benchmark_passages(documents, benchmark).collect(), texts):
        own, hits, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            for start in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[start : start + 10]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hits.update(range(i, i + len(window)))
                        found |= {item} - {None}
        assert (row._found.n_words, row._found.hits, row._found.items) == (len(own), sorted(hits), sorted(found))
        assert words(" ".join(text[s.start : s.end] for s in row._found.spans)) == [own[i] for i in sorted(hits)] if text else not hits
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(documents, benchmark.limit(0)).filter("size(_found.hits) > 0").count() == 0


def test_near_duplicates(documents, nothing, texts):
    def simhash(text):
        own = lower(text or "").split()
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    smallest = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    want = Counter((texts[i][0], prints[i], smallest[group[i]]) for i in range(len(texts)))
    assert Counter((r.doc_id, r.print % 2**64, r.component_id) for r in near_duplicates.group_near_duplicates(documents).collect()) == want
    assert near_duplicates.group_near_duplicates(nothing).count() == 0
    kept = {r.doc_id for r in near_duplicates.drop_near_duplicates(documents).collect()}
    assert {1, 4, 32, None} <= kept and not {2, 3, 5, 33} & kept


def test_repeated_ids_lose_no_text(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, first), (7, first), (7, second), (8, third), (8, third), (8, fourth), (9, fourth), (None, first)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (7, second), (8, third), (8, fourth), (None, first)])


def test_shards_lose_no_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63 - 1, 1500)
    flips = np.int64(1) << rng.integers(0, 63, (3, 1500))
    prints = np.unique(np.concatenate([centres, centres ^ flips[0], centres ^ flips[0] ^ flips[1], centres ^ flips[2], np.arange(3000)]))
    assert near_duplicates.distances(np.array([-1, 1, -2]), np.int64(1)).tolist() == [63, 0, 64]
    tree = near_duplicates.build_tree(prints, 2, 100)
    assert tree is not None
    shards = defaultdict(set)
    for shard, part in near_duplicates.route(prints, tree, 2):
        for one in part.tolist():
            shards[one].add(shard)
    for one in prints[::7].tolist():
        near = prints[near_duplicates.distances(prints, np.int64(one)) <= 2].tolist()
        assert all(shards[one] & shards[other] for other in near)


def test_pieces_match_the_library(documents, texts):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=model_file)
    rows = sentencepieces.decode(sentencepieces.encode(documents, model_file), model_file).collect()
    assert [(r.doc_id, r.token_ids, r.text) for r in rows] == [(i, model.encode(t or ""), t or "") for i, t in texts]


@pytest.mark.parametrize("block_words", [50, 1_000_000])
def test_language_model(documents, nothing, texts, block_words, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    singles, pairs, before = Counter(), Counter(), Counter()
    for _, text in texts:
        own = words(text)
        singles.update(own)
        pairs.update(zip(["", *own], own))
        before.update(["", *own][: len(own)])
    got = Counter((r.doc_id, r.n_words, None if r.log_score is None else round(r.log_score, 6)) for r in language_model.score_texts(documents).collect())
    want = Counter()
    for i, text in texts:
        own = words(text)
        scores = [pairs[v, w] / before[v] if pairs[v, w] > 1 else 0.4 * singles[w] / singles.total() for v, w in zip(["", *own], own)]
        want[i, len(own), round(sum(map(math.log, scores)) / len(own), 6) if own else None] += 1
    assert got == want
    assert language_model.score_texts(nothing).count() == 0


def test_web_archives(spark):
    pages = [(3, "http://a/1", "<p>same</p>"), (1, "http://a/2\r\nX: y", "<p>same</p>"), (2, None, None), (4, "u", ""), (5, "v", "é\r\n\r\nWARC/1.1\r\n")]
    path = new_output_dir(spark, "warc-test")
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {tuple(r) for r in web_archives.read_archives(spark, path).collect()}
    first = {3: 1, 4: 2}
    want = set()
    for page, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((page, len(payload), digest, "revisit" if page in first else "response", first.get(page)))
    assert got == want


@pytest.mark.parametrize("length", [12, 400])
def test_repeated_passages(documents, nothing, texts, length):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for (i, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for start in range(len(d) - length + 1):
            if seen[d[start : start + length]] > 1:
                gone[start : start + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want[i, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), kept] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.cut_repeats(documents, length).collect())
    assert got == want
    assert repeated_passages.cut_repeats(nothing).count() == 0


def test_secrets_are_confirmed_by_structure():
    """Keys and tokens here are made up for the test; none opens anything."""
    number = b"\x02\x10" + bytes(range(16))
    key = base64.b64encode(b"\x30\x24" + number + number).decode()
    token = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in (b'{"alg":"HS256"}', b'{"sub":"x"}', b"signature"))
    text = f"API_KEY = 'abcdef12' password: abc {key} {token} AKIA{'B' * 16} {'0af1' * 6} {'QUJD' * 12}"
    kinds = [secrets.KINDS[kind] for _, kind, _ in secrets.find(text)]
    assert kinds == ["assign", "key", "token", "access", "hex"]
    assert secrets.find(None) == secrets.find("") == []
    assert [text[s:e] for s, k, e in secrets.find(text) if k == 3] == [token]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    "])
def test_wrapped_keys_end_where_they_say(line_break):
    """Keys here are made up for the test; none opens anything."""

    def field(data):
        return len(data).to_bytes(4) + data

    numbers = [b"\x02\x50" + bytes(range(80)) + b"\x02" + bytes([n]) + bytes(range(n)) for n in (40, 41, 42)]
    keys = [b"\x30\x81" + bytes([len(n)]) + n for n in numbers]
    public = field(b"ssh-ed25519") + field(bytes(range(32)))
    for cipher, tag in ((b"none", b""), (b"aes256-gcm@openssh.com", bytes(16))):
        keys.append(b"openssh-key-v1\0" + field(cipher) + field(b"none") + field(b"") + (1).to_bytes(4) + field(public) + field(bytes(range(136))) + tag)
    codes = [base64.b64encode(key).decode() for key in [*keys, public]]
    assert {code.count("=") for code in codes[:3]} == {0, 1, 2}
    wrapped = [line_break.join(code[i : i + 64] for i in range(0, len(code), 64)) for code in codes]
    for after in ("-----END PRIVATE KEY-----", "word"):
        text = "".join(f"-----BEGIN PRIVATE KEY-----{line_break}{body}{line_break}{after}\n" for body in wrapped)
        assert [text[s:e] for s, k, e in secrets.find(text) if secrets.KINDS[k] == "key"] == wrapped


def test_hostile_texts_are_read_once(spark):
    """Texts here are made up to be slow to search: false keys on every line, and headers nested without end."""
    started = time.monotonic()
    line = base64.b64encode(b"\x30\x84\x00\x0f\x00\x00\x02\x01\x01\x30\x84\x00\x0e\x00\x00" + bytes(30)).decode()
    assert secrets.find(f"{line}\n" * 160_000) == []
    lines = "3084000f0000020101" + f"{'0' * 30}\n3084000f0000020101" * 50_000 + "\nxyz"
    assert {secrets.KINDS[kind] for _, kind, _ in secrets.find(lines)} == {"hex"}  # long hex runs, but no key among them
    header = base64.urlsafe_b64encode(b'{"a":' + b'{"a":' * 200_000).decode().rstrip("=")
    assert secrets.find(f"{header}.{header}.") == []
    assert time.monotonic() - started < 60
    rows = [(1, f"{header}.x.", "clash"), (2, None, None), (3, "password=abcdef12", "clash")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()
    assert {r.doc_id: [(s.start, s.kind, s.end) for s in r._secrets] for r in found} == {1: [], 2: [], 3: [(0, 0, 17)]}
    assert secrets.find_secrets(spark.createDataFrame([], "text string")).count() == 0


def test_licences(documents, nothing, spark):
    rows = [(1, "CC BY cc-by"), (2, "Released under the MIT License. All rights reserved"), (3, None), (4, "all rights"), (5, "the GNU General Public License, version 3")]
    found = licenses.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {r.doc_id: [(p.label, p.start) for p in r._licences.places] for r in found}
    assert places == {1: [("cc-by", 0), ("cc-by", 2)], 2: [("reserved", 5), ("mit", 2)], 3: [], 4: [], 5: [("gpl", 2), ("gpl-3.0", 2)]}
    assert all(0 < p.score <= 1 for r in found for p in r._licences.places)
    assert licenses.find_licences(nothing).count() == 0


def test_licences_match_a_plain_search(spark, tmp_path):
    """Texts made up from the words of all notices, whole notices, and notices that are cut off."""
    notices = licenses.PHRASES + licenses.NOTICES
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    rng = np.random.default_rng(5)
    rows = [(i, f"{n.text.title()}. {n.text}; {n.key_phrase}") for i, n in enumerate(notices)]
    rows += [(100 + i, " ".join(n.text.split()[2:-2])) for i, n in enumerate(notices)]
    rows += [(200 + i, " ".join(rng.choice(vocabulary[: 4 + i], 300))) for i in range(20)]
    rows += [(300, "cc by " * 500), (301, None), (302, "by cc"), (303, "license"), (303, "license")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def places(text, wanted):
        own = words(text)
        return sorted((n.label, i) for n in wanted for k in [n.key_phrase.split()] for i in range(len(own)) if own[i : i + len(k)] == k)

    found = licenses.find_licences(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    got = Counter((r.doc_id, tuple(sorted((p.label, p.start) for p in r._licences.places))) for r in found)
    assert got == Counter((i, tuple(places(t, notices))) for i, t in rows)
    assert all(math.isclose(max(p.score for p in r._licences.places), 1) for r in found if r.doc_id < 100)

    want = Counter()
    for i, text in rows:
        base = places(text, licenses.PHRASES)
        starts = [start for _, start in base] or [None]
        named = [",".join(sorted({label for label, _ in part})) for part in (base, places(text, notices))]
        want[i, len(words(text)), len(base), min(starts), max(starts), *named] += 1
    assert Counter(tuple(r)[:7] for r in queries.find_licences(spark, str(tmp_path)).collect()) == want


def test_quality_measures_and_cutoffs(spark, documents, nothing):
    rows = {(r.doc_id, r._measures.n_words, r._measures.n_repeat_words) for r in quality.measure(documents).collect()}
    assert {(1, 0, 0), (3, 0, 0), (34, 4000, 4000)} <= rows
    made_up = [(i, " ".join(f"word{i * 31 + j}" + ("#$" if i % 10 == 0 else "") for j in range(30)), "en" if i % 2 else None) for i in range(6000)]
    measured = quality.measure(spark.createDataFrame(made_up, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(6000)] + [(1, None), (None, 1)], "doc_id long, quality int")
    judged = quality.judge(measured, quality.fit_cutoffs(measured, labels))
    assert {r.doc_id for r in judged.filter("NOT _kept").collect()} == set(range(0, 6000, 10))
    assert quality.judge(quality.measure(nothing), quality.fit_cutoffs(quality.measure(nothing), labels)).count() == 0


def test_small_languages_get_cutoffs(spark):
    """Made-up documents: four languages of 230 good and 20 bad ones, marked by symbols or, in the last, by repeated lines."""
    rows = []
    for i in range(1000):
        lines = [f"word{i * 90 + 3 * j} of text{i * 90 + 3 * j}" for j in range(30)]
        if i % 250 < 20:
            lines = [line + "#$" for line in lines] if i < 750 else [part for line in lines for part in (line, "read more")]
        rows.append((i, "\n".join(lines), "abcd"[i // 250]))
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, int(i % 250 >= 20)) for i in range(1000)], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(measured, labels)
    assert {(r.stratum, r.rule) for r in cutoffs.collect()} == {("a", "symbols"), ("b", "symbols"), ("c", "symbols"), ("d", "repeated_lines")}
    assert {r.doc_id for r in quality.judge(measured, cutoffs).filter("NOT _kept").collect()} == {i for i in range(1000) if i % 250 < 20}
    few = labels.filter("doc_id % 250 < 220")  # 200 good labels a language prove nothing
    assert quality.fit_cutoffs(measured, few).count() == 0


def test_binomial_bound_is_exact(spark):
    from pyspark.sql import functions as F

    for n, share, left in ((100, 0.05, 0.05), (3000, 0.005, 0.003), (20, 0.01, 0.05)):
        got = spark.range(1).select(quality.most_false_rejections(F.lit(n).cast("long"), share, F.lit(left))).first()[0]
        total, k = 0.0, -1
        while (total := total + math.comb(n, k + 1) * share ** (k + 1) * (1 - share) ** (n - k - 1)) <= left:
            k += 1
        assert got == k
