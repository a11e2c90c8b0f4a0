"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skyfold.llm import (hilbert_packing, line_crf, line_frequency, link_trust, personal_data, posting_lists, rans,
                         simhash_pivots, token_counts, token_files, trie_bpe)
from skyfold.llm.components import component_roots
from skyfold.llm.tokens import load_tokenizer, tokenizer_path, word_encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0d]+")
PIECES = ["the ", "th", "a", "ing ", "  ", "\n", "'s ", ".", "12", "é", "字", "Σ ", "<|endoftext|>", "\t", "\x1c", "%%%", "Zu "]


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(1, 80))) for _ in range(n)]
    return [None, "", " \n ", "word", "ab " * 3000, *texts, *texts[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 7 == 0 else f"host{i % 2}", None) for i, t in enumerate(made_up_texts(150))]
    # A repeated row, and a column whose name an operator also uses.
    return spark.createDataFrame([*rows, rows[-1]], DOCS).withColumn("quality_score", F.lit("own")).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_and_token_files(spark, docs, empty, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    library, texts = load_tokenizer(path), texts_of(docs)
    expected = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = token_counts.token_counts(docs, path).collect()
    assert len(counts) == docs.count()
    assert all((r.n_tokens, r.n_bytes) == (len(expected[r.doc_id]), len(texts[r.doc_id].encode())) for r in counts)
    assert all(token_counts.count_tokens(library, t, chunk=20, overlap=3) == len(expected[i]) for i, t in texts.items())
    assert all(word_encoder(path).encode(t) == np.array(expected[i], "<u4").tobytes() for i, t in texts.items())
    token_files.write_token_files(docs, f"{scratch}/full", path, end_id=2)
    read = token_files.read_token_files(spark, f"{scratch}/full").collect()
    assert Counter(r.doc_id for r in read) == Counter(r.doc_id for r in docs.collect())
    for r in read:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*expected[r.doc_id], 2] and r.ids_crc32 == zlib.crc32(r.ids)
    token_files.write_token_files(empty, f"{scratch}/empty", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0
    assert token_counts.token_counts(empty, path).count() == 0


def test_entropy_coding_round_trip():
    ids = np.minimum(np.random.default_rng(3).zipf(1.4, 30_000) - 1, 999).astype(np.uint32)
    coder = rans.Coder(rans.shared_frequencies(np.bincount(ids, minlength=1000)))
    for n in (0, 1, 63, 64, 65, 30_000):
        assert (coder.decode(coder.encode(ids[:n], lanes=64)) == ids[:n]).all()
    block, step = coder.encode(ids, lanes=64), 64 * rans.STEPS_BETWEEN_CHECKPOINTS
    parts = [coder.decode(block, i) for i in range(-(-len(ids) // step))]
    assert (np.concatenate(parts) == ids).all()
    with pytest.raises(ValueError):
        coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_trie_encoding_equals_the_library(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library, texts = load_tokenizer(path), texts_of(docs)
    for r in trie_bpe.encode_documents(docs, path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    assert trie_bpe.encode_documents(empty, path).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = hilbert_packing.pack_documents(docs, path, end_id=1, sequence_tokens=64).collect()
    at = {s: 0 for s in range(max(r.sequence_id for r in rows) + 1)}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id] and len(r.ids) == 4 * r.length
        at[r.sequence_id] += r.length
    assert all(n == 64 for n in list(at.values())[:-1])
    words, texts, copies = word_encoder(path), texts_of(docs), Counter(r.doc_id for r in docs.collect())
    for doc_id, text in texts.items():
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == doc_id)
        if copies[doc_id] == 1:
            assert b"".join(ids for _, ids in own) == words.encode(text) + np.array([1], "<u4").tobytes()
    assert hilbert_packing.pack_documents(empty, path, 1, 64).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, empty):
    texts = texts_of(docs)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
        if group == before:
            break
    rows = simhash_pivots.near_duplicates(docs, shingle_words=3, max_bits=3).collect()
    assert len(rows) == docs.count()
    assert all((r.print % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in rows)
    kept = simhash_pivots.first_of_groups(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash_pivots.near_duplicates(empty, 3, 3).count() == 0


def test_texts_that_share_an_id_stand_for_their_own_groups(spark):
    text = lambda name: " ".join(f"{name}{j}" for j in range(60))
    rows = [(1, text("a")), (1, text("b")), (2, text("b")), (3, text("a")), (1, text("a")), (None, text("c"))]
    kept = simhash_pivots.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, text("a")), (1, text("b")), (None, text("c"))])


def test_large_groups_are_cut_into_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash_pivots, "CELL_ROWS", 4)
    chain = [(1 << i) - 1 for i in range(0, 60, 3)]  # each within 3 bits of the next only
    distinct = spark.createDataFrame([(p,) for p in chain], "print long")
    roots = component_roots(simhash_pivots.linked_fingerprints(distinct, 3)).collect()
    assert {r.root for r in roots} == {0} and len(roots) == len(chain) - 1


def test_text_rules(docs, empty):
    rows = line_frequency.judge_documents(docs).collect()
    texts = texts_of(docs)
    for r in rows:
        words = WORD.findall(texts[r.doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert line_frequency.clean_documents(docs).columns == docs.columns
    assert line_frequency.judge_documents(empty).count() == 0


def test_frequent_lines_are_removed_but_once(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, f"Accept all cookies\n{own(i)}", "en", "a", 1) for i in range(40)]
    rows.append((99, f"{own(99)[:400]}\n" + "accept  all COOKIES\n", "en", "b", 1))
    limits = line_frequency.LineLimits(min_documents=20)
    kept = {r.doc_id: r for r in line_frequency.clean_documents(spark.createDataFrame(rows, DOCS), limits).collect()}
    assert len(kept) == 41
    assert "cookies" in kept[0].text and "COOKIES" in kept[99].text
    assert all(kept[i].text == own(i) and kept[i].n_chars == len(own(i)) for i in range(1, 40))


def test_frequent_lines_are_removed_from_large_hosts_too(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, ("Accept all cookies\n" if i < 30 else "") + own(i), "en", "a", 1) for i in range(2000)]
    kept = line_frequency.clean_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(kept) == 2000 and [r.doc_id for r in kept if "cookies" in r.text] == [0]


def test_documents_are_judged_by_the_characters_of_words(spark):
    notice = "a b c d e f g h i j k l m n o p q r s t u v w x y z"  # half of it is spaces
    own = lambda i: " ".join(f"{i}x{j}" for j in range(26))[:110].ljust(110, "z")
    rows = [(i, f"{notice}\n{notice}\n{notice} {own(i)}\n{notice}", "en", "a", 1) for i in range(40)]
    for r in line_frequency.judge_documents(spark.createDataFrame([*rows, rows[5]], DOCS)).collect():
        words = sum(map(len, WORD.findall(rows[r.doc_id][1])))
        removed = 0 if r.doc_id == 0 else 3 * 26
        assert r.removed_chars == removed and r.kept == (not r.base_failed and words - removed >= 0.3 * words)


def test_own_columns_survive_the_stages_of_a_pipeline(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    extra = {c: F.lit("own") for c in ("_id", "_key", "_removed", "quality_score", "print", "root", "first", "host", "spans", "kinds")}
    table = spark.createDataFrame([(i, f"Share this page\n{own(i)}", "en", "a", 1) for i in range(30)], DOCS).withColumns(extra)
    field = line_crf.fit_line_field(table, spark.createDataFrame([], "doc_id long, quality int"))
    for kept in (line_frequency.clean_documents(table), simhash_pivots.first_of_groups(table, 3, 3),
                 line_crf.drop_junk(table, field, 0.3), personal_data.mask_personal_data(table)):
        assert kept.columns == table.columns
        rows = kept.collect()
        assert len(rows) == 30 and all(r[c] == "own" for r in rows for c in extra)


def test_rows_without_id_are_cleaned_and_kept(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(None if i % 2 else i, f"Accept all cookies\n{own(i)}", "en", "a", 1) for i in range(40)]
    rows += [(None, f"Share this page\n{own(i)}", "en", "b", 1) for i in range(40)]
    kept = line_frequency.clean_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(kept) == 80 and [r.doc_id for r in kept if "cookies" in r.text] == [0]
    assert sum("Share" in r.text for r in kept) == 1


def test_line_field_learns_junk(spark, empty):
    draw = random.Random(4)
    words = lambda sign: " ".join(draw.choice("lorem ipsum dolor sit amet elit".split()) + str(draw.randint(0, 999)) + sign
                                  for _ in range(40))
    rows = [(i, "\n".join(words("%%%" if i % 3 == 0 else "") for _ in range(3)), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None), (301, "", 1)], "doc_id long, text string, quality int")
    field = line_crf.fit_line_field(table, table.where("doc_id < 200"))
    scores = {r.doc_id: r.quality_score for r in line_crf.score_documents(table, field).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert line_crf.score_documents(empty, field).count() == 0
    assert line_crf.fit_line_field(table, table.limit(0)).score(["any"])[0] == 0.5


def test_personal_data(spark, empty):
    # Addresses, numbers and the token are made up; the card number is a public test number.
    text = 'Mail a.b@mail.example.com, ip 10.0.0.256 or 10.0.0.25 😀 card 4111 1111 1111 1111, +1 (017) 555-7713. token = "0a1b2c3d4e5f60718293"'
    table = spark.createDataFrame([(1, text, None, None, len(text)), (2, None, None, None, None), (3, "9" * 20_000, None, None, None)], DOCS)
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    base = [(personal_data.KINDS[s.rank], text[s.start:s.end]) for s in found[1].base]
    assert base == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert {s.start for s in found[1].base} <= {s.start for s in found[1].spans}
    assert not found[2].spans and not found[3].base
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(table).collect()}
    assert masked[1].text.startswith("Mail <email>, ip 10.0.0.256 or <ip> 😀 card <card>, <phone>.")
    assert masked[1].n_chars == len(masked[1].text) and masked[2].text is None
    assert personal_data.find_personal_data(empty).count() == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Confirmed personal data by its definition."""
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    count = lambda s: sum(c.isdigit() for c in s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= count(s) <= 19 and luhn(re.sub("[^0-9]", "", s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= count(s) <= 15)}
    return sorted((m.start(), rank, m.end()) for rank, (pattern, fits) in enumerate(kinds.values())
                  for m in re.finditer(pattern, text) if fits(m[0]))


def test_personal_data_equals_its_definition(spark):
    # Addresses and numbers are made up.
    draw = random.Random(5)
    parts = ["4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "300.1.1.1", "a@b.example", "é字", "+1 (017) 555-7713", "12", "7 ", "-", ". ", "word", "@", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.choice([3, 40, 900]))) for _ in range(40)]
    table = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(texts)], DOCS)
    for r in personal_data.find_personal_data(table).collect():
        assert [(s.start, s.rank, s.end) for s in r.base] == plain_spans(texts[r.doc_id])
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    for r in personal_data.mask_personal_data(table).collect():
        text, upto, out = texts[r.doc_id], 0, ""
        for s in found[r.doc_id]:
            if s.start >= upto:
                out += text[upto:s.start] + f"<{personal_data.KINDS[s.rank]}>"
            upto = max(upto, s.end)
        assert r.text == out + text[upto:]


def test_loose_candidates(spark):
    # Numbers and secrets are made up.
    texts = {"(017) 555-7713 or x(018)555-7713": ["(017) 555-7713", "(018)555-7713"], "5 (017) 555-7713": [], "5(017) 555-7713": [],
             "+(017) 555-7713": [], "((017) 555-7713": [], "(017) 555-77134": [], "PWD: abcdefgh1": ["PWD: abcdefgh1"],
             "in 2021, 1234 5678-9012345": ["1234 5678-9012345"], "12345678901": [], "api_key='12345678'": ["api_key='12345678"], "": [], None: []}
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    loose = {r.doc_id: r.loose for r in personal_data.candidate_spans(table).collect()}
    assert [[s.found for s in loose[i]] for i in range(len(texts))] == [*texts.values()]
    assert loose[7][0].before == ", "  # the text since the number before


def test_only_texts_that_may_hold_a_kind_are_searched_for_it(docs):
    plan = personal_data.candidate_spans(docs.select("text"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == plan.count("THEN regexp_extract_all(") == len(personal_data.PATTERNS)
    assert plan.count("split(coalesce(text") == plan.count("THEN split(coalesce(text") == len(personal_data.PATTERNS)


def test_texts_of_very_many_numbers_take_seconds(spark):
    text = " x ".join(str(n) for n in range(100_000, 200_000)) + " a@b.example" * 20_000
    table = spark.createDataFrame([(1, text, None, None, None)], DOCS)
    start = time.monotonic()
    assert len(personal_data.find_personal_data(table).first().base) == 20_000
    assert personal_data.mask_personal_data(table).first().text.count("<email>") == 20_000
    assert time.monotonic() - start < 60


def test_trust_spreads_along_links(spark):
    link = lambda host: f'<a class="x" href="https://{host}/p">'
    pages = [(1, "http://good.org/fr/", link("friend.com") * 2), (2, "http://friend.com/a?q#f", None), (3, "HTTP://Bad.NET/x", None),
             (4, "http://fan.com", link("bad.net")), (5, None, None), (6, "no host", ""), (7, "http://a.EXAMPLE.net/en/1", None),
             (7, "http://a.EXAMPLE.net/en/1", None)]
    rows = link_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 8
    assert got == {1: ("good.org", "/fr/", "org/fr/", "allow"), 2: ("friend.com", "/a", None, "allow"),
                   3: ("bad.net", "/x", "net/", "block"), 4: ("fan.com", "", None, "block"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("a.example.net", "/en/1", "example.net/en/", "allow")}
    assert next(r for r in rows if r.page_id == 2).trust > 0.5


def test_distrust_reaches_every_host_that_links_to_blocked_ones(spark):
    links = lambda *hosts: "".join(f'<a href="http://{h}/p">' for h in hosts) + '<a href="/own">' * 5
    bad = [f"bad{i}.net" for i in range(5)]
    pages = [(h, links(h, "plain.com")) for h in bad] + [(f"fan{i}.com", links(f"fan{i}.com", *bad)) for i in range(10)]
    pages += [("news.com", links("bad0.net", *(f"site{i}.com" for i in range(20)))), ("plain.com", links("plain.com"))]
    table = spark.createDataFrame([(i, f"http://{h}/", html) for i, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in link_trust.judge_pages(table).collect()}
    assert {h for h, v in verdicts.items() if v == "allow"} == {"news.com", "plain.com"}


def test_the_number_of_linking_hosts_changes_no_verdict(spark):
    link = lambda host: f'<a href="http://{host}/p">'
    pages = [("bad.net", None), *((f"fan{n}.com", link("bad.net")) for n in range(6))]
    pages += [(f"good{n}x{i}.org/fr", link(f"fan{n}.com")) for n in range(6) for i in range(n)]
    table = spark.createDataFrame([(i, f"http://{h}/", html) for i, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    verdicts = {r.host: r.verdict for r in link_trust.judge_pages(table).collect()}
    assert [verdicts[f"fan{n}.com"] for n in range(6)] == ["block"] + ["allow"] * 5


def test_host_scores_equal_a_plain_iteration(spark):
    draw = random.Random(3)
    links = {(draw.randrange(12), draw.randrange(12)): draw.randint(1, 4) for _ in range(30)}
    links = {pair: n for pair, n in links.items() if pair[0] != pair[1]}
    own = {h: (float(h % 5 == 0), float(h % 4 == 1)) for h in range(12)}
    out = Counter()
    for (a, _), n in links.items():
        out[a] += n
    trust = rank = distrust = dict.fromkeys(own, 0.0)
    for _ in range(200):
        spread = lambda score, h: 0.85 * sum(n / out[a] * score[a] for (a, b), n in links.items() if b == h)
        met = {h: 0.85 * sum(n / out[h] * distrust[b] for (a, b), n in links.items() if a == h) for h in own}
        trust, rank, distrust = ({h: 0.15 * own[h][0] + spread(trust, h) for h in own}, {h: 0.15 + spread(rank, h) for h in own},
                                 {h: own[h][1] + (1 - own[h][1]) * met[h] for h in own})
    share = {h: (trust[h] - 0.15 * own[h][0]) / (rank[h] - 0.15) if rank[h] > 0.15 else 0 for h in own}
    edges = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in links.items()], "from_host string, to_host string, n long")
    seeds = spark.createDataFrame([(str(h), *o) for h, o in own.items()], "host string, trust double, distrust double")
    for r in link_trust.propagate(edges, seeds, 0.85, 1e-4).collect():
        h = int(r.host)
        assert (r.trust, r.distrust) == pytest.approx((own[h][0] + (1 - own[h][0]) * share[h], distrust[h]), abs=0.01)


def test_equal_scores_come_by_id(spark):
    angles = np.linspace(0.1, 6, 30)
    around = [(i + 1, [1.0, float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)]  # all as far from the axis
    table = spark.createDataFrame([(100, [2.0, 0.0, 0.0]), *around], "id long, vector array<double>")
    found = posting_lists.nearest_vectors(table, table.where("id = 100"), 5).orderBy("rank").collect()
    assert [r.id for r in found] == [1, 2, 3, 4, 5]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 8))
    vectors[100:140] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "id long, vector array<double>")
    found = posting_lists.nearest_vectors(table, table.where("id % 50 = 0"), 5, posting_lists.ListSettings(list_rows=64, part_rows=16))
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -score))[:5].tolist()) & {r.id for r in got[q]})
        assert [r.rank for r in got[q]] == [1, 2, 3, 4, 5] and len({r.id for r in got[q]}) == 5
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert [r.id for r in got[100]] == [101, 102, 103, 104, 105]
    assert posting_lists.nearest_vectors(table.limit(0), table, 5).count() == 0


def test_queries_read_as_many_lists_as_they_need(spark):
    vectors = np.random.default_rng(8).standard_normal((2048, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    settings = posting_lists.ListSettings(list_rows=4, copies=1)  # 512 lists
    found = posting_lists.nearest_vectors(table, table.where("id % 32 = 0"), 5, settings).collect()
    score = vectors[::32] @ vectors.T
    score[np.arange(64), np.arange(0, 2048, 32)] = -2
    nearest = {(32 * q, int(i)) for q, row in enumerate(score) for i in np.argsort(-row)[:5]}
    assert len(nearest & {(r.query_id, r.id) for r in found}) >= 0.9 * len(nearest)


def test_clustered_vectors_need_few_lists(spark):
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.standard_normal((64, 16)), 64, axis=0) + 0.1 * rng.standard_normal((4096, 16))
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "first long, vector array<double>")
    asked = vectors[:100].astype(np.float32)
    near = posting_lists.true_neighbours(table, asked, 5).collect()
    score = vectors[:100] @ vectors.T
    score[np.arange(100), np.arange(100)] = -2
    plain = {(q, tuple(vectors[i])) for q in range(100) for i in np.argsort(-score[q])[:5]}
    assert len(plain & {(r.trial, tuple(r.vector)) for r in near}) >= 495  # single precision may swap near ties
    settings = posting_lists.ListSettings()
    graph = posting_lists.CentroidGraph(posting_lists.split_evenly(vectors, 64), settings.links)
    most, ratio = posting_lists.lists_to_read(graph, asked, near, settings)
    assert most <= 16 and ratio >= 1
