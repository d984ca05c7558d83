"""Each text operator against a plain version of it, on small rows that hold odd cases."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from escrutinio.llm import cotraining, decontaminate, language, linechunks, neardup, packing, pages, quality, repeats
from escrutinio.llm import stages, tokencount

SCHEMA = "doc_id bigint, text string, lang string, source string, ratio int, key int, value string"


def prose(seed, n, words=400):
    """Invented text for the tests: ``n`` words from a small vocabulary, in lines."""
    chance = random.Random(seed)
    vocabulary = ["".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 8))) for _ in range(words)]
    text = [chance.choice(vocabulary) + chance.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n)]
    return " ".join(text).replace("\n ", "\n")


def table(spark, texts):
    """Documents with columns whose names the operators use themselves, some of them null."""
    rows = [(at, text, "xx", None, at, None, "v") for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 6000)
    near = prose(2, 300)
    edited = near.split(" ")
    edited[150] = "otherword"
    passage = prose(3, 80)
    return [
        long, near, " ".join(edited), near, None, "", "   \n\t ", "one", "two words", "ñandú é 漢字 <|endoftext|>x",
        prose(4, 120) + "\n" + passage + "\n" + prose(5, 90), prose(6, 70) + "\n" + passage + "\n" + prose(7, 200),
        "same line\n" * 200, "ab" * 2000, long[:9000], prose(8, 900), "one", "A\x1cB \x85 c 12's it's",
    ]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_quality_statistics(spark, texts):
    found = by_id(quality.quality_rules(table(spark, texts)))
    assert len(found) == len(texts)
    for at, text in enumerate(texts):
        data = (text or "").encode()
        words = data.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 2000 else None
        row = found[at]
        assert row.n_words == len(words) and row.word_chars == len(b"".join(words).decode())
        if hit is not None:
            assert row.n_repeat_words == len(hit)
            assert row.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert found[15].kept and not found[12].kept and found[12].n_dup_lines == 199
    assert quality.quality_rules(table(spark, [])).count() == 0


def test_the_last_chunk_counts_by_its_bytes():
    # Random letters made up for the test, as encoded data would look.
    junk = "".join(random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=3000)).encode()
    text = prose(1, 6000).encode()[: 2 * quality.CHUNK_BYTES]
    compressor = quality.zstandard.ZstdCompressor(level=3)
    assert quality.compression(text, compressor)[1] == 0
    assert quality.compression(text + junk, compressor)[1] == 3000 / (len(text) + 3000)
    assert quality.compression(text[: quality.CHUNK_BYTES] + junk, compressor)[1] == 3000 / (quality.CHUNK_BYTES + 3000)


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = [*texts, *(texts[1].replace("a", "e", n) for n in range(0, 60, 6))]
    found = by_id(neardup.near_duplicates(table(spark, docs), shingle_words=3, threshold=0.85))
    sets = []
    for text in docs:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    component = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = min(component[i], component[j])
    assert [found[i].component_id for i in range(len(docs))] == component
    assert [found[i].n_shingles for i in range(len(docs))] == [len(s) for s in sets]
    assert all(found[i].kept == (component[i] == i) for i in range(len(docs)))


def test_large_groups_are_dealt_in_pairs_of_blocks(spark):
    members = spark.range(50).selectExpr("7L AS key", "id AS node")
    parts = {}
    for row in stages.split_groups(members, "key", "node", 10).collect():
        parts.setdefault(row.part, set()).add(row.node)
    pairs = {(a, b) for part in parts.values() for a in part for b in part if a < b}
    assert len(pairs) == 50 * 49 // 2 and max(map(len, parts.values())) < 30


def test_components_of_paths_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = stages.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {row.node: row.component for row in found} == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def repeated_bytes(texts):
    """Which bytes a string of SPAN bytes covers that starts elsewhere too."""
    seen, span = {}, repeats.SPAN
    data = [(text or "").encode() for text in texts]
    for at, text in enumerate(data):
        for start in range(len(text) - span + 1):
            seen.setdefault(text[start : start + span], []).append((at, start))
    covered = [bytearray(len(text)) for text in data]
    for places in seen.values():
        for at, start in places if len(places) > 1 else ():
            covered[at][start : start + span] = b"\1" * span
    return data, covered


@pytest.mark.parametrize("large", [2000, 1])
def test_repeats_equal_all_strings(spark, texts, large, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE_ANCHOR", large)
    found = by_id(repeats.remove_repeats(table(spark, texts)))
    data, covered = repeated_bytes(texts)
    for at, (text, gone) in enumerate(zip(data, covered)):
        rest = bytes(b for b, out in zip(text, gone) if not out)
        assert (found[at].n_bytes, found[at].n_removed) == (len(text), sum(gone))
        assert found[at].n_spans == bytes(gone).replace(b"\0", b" ").split().__len__()
        assert found[at].kept_sha256 == hashlib.sha256(rest).hexdigest()


def test_suffix_family_levels():
    chance = np.random.default_rng(1)
    strings = chance.integers(97, 99, (3000, 12)).astype(np.uint8).view("S12").ravel()
    family, found = repeats.SuffixFamily(), []
    for at in range(0, 3000, 100):
        places = np.column_stack([np.zeros(100, np.int64), np.arange(at, at + 100)])
        found.append(family.add(strings[at : at + 100], places))
        assert len(family.levels) < 14
    again = {int(start) for part in (*found, family.seen_again()) for _, start in part}
    assert again == {at for at, s in enumerate(strings) if (strings == s).sum() > 1}


def test_benchmark_words(spark, texts):
    items = [texts[10][300:500], "one", "two words", None, "", prose(99, 30), texts[10][300:500]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = by_id(decontaminate.benchmark_overlap(table(spark, texts), benchmark))
    for at, text in enumerate(texts):
        words, hit, which = decontaminate.split_words((text or "").encode()), set(), set()
        for item_id, item in enumerate(items):
            item = decontaminate.split_words((item or "").encode())
            size = min(10, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == item[i : i + size]:
                        hit |= set(range(j, j + size))
                        which.add(str(item_id))
        assert (found[at].n_words, found[at].n_hit, found[at].n_items) == (len(words), len(hit), len(which))
        assert found[at].items_sha256 == hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()


def test_packing_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(table(spark, texts), path).collect()
    tokenizer, sequences = Tokenizer.from_file(path), {}
    for at, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((row for row in rows if row.doc_id == at), key=lambda row: row.start)
        assert sum(row.length for row in mine) == len(ids)
        for row in mine:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.CAPACITY
    assert len(sequences) <= sum(row.length for row in rows) // packing.CAPACITY + 2


def test_word_cache_equals_the_tokenizer_on_random_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encode, chance = Tokenizer.from_file(path), packing.WordEncoder(path), random.Random(1)
    for _ in range(5000):
        text = "".join(chance.choices("abzAZ İıIiçÇ.,;:'-!?()019½²ñßΣς\u0307漢 \n\t“…_", k=chance.randint(1, 14)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, "<u4").tobytes(), text


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram(tokencount.read_vocabulary(path), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    odd = [*texts, "▁▁ x▁y 😀😀", "<s> <0x41> <unk>"]
    found = by_id(tokencount.count_tokens(table(spark, odd), path))
    assert [found[at].n_tokens for at in range(len(odd))] == [len(tokenizer.encode(t or "").ids) for t in odd]


def test_line_chunks(spark, texts):
    assert all("".join(linechunks.line_chunks(text)) == text for text in texts if text is not None)
    passage = "\n".join(f"shared line number {n} of the passage" for n in range(30))
    docs = ["start a\n" + passage + "\nend a", "begin b\nmore b\n" + passage + "\nlast b", None, "", "single", "single"]
    found = by_id(linechunks.drop_repeated_chunks(table(spark, docs)))
    assert found[0].text == docs[0] and [found[n].text for n in (2, 3, 4, 5)] == docs[2:]
    assert found[1].text.startswith("begin b") and found[1].n_removed_lines >= 20
    assert len(found[1].text.split("\n")) == found[1].n_lines - found[1].n_removed_lines


@pytest.mark.parametrize("n_lines", [1, 2, 3, 4, 5])
def test_short_repeated_passages_go_whole(spark, n_lines):
    docs, want = [], []
    for at in range(12):
        passage = [f"line {n} of passage {at}" for n in range(n_lines)] if n_lines > 1 else [prose(at, 60).replace("\n", " ")]
        docs += ["\n".join([f"before {at}", *passage, f"after {at}"]), "\n".join([f"ahead {at}", "", *passage, "", f"behind {at}"])]
        want += [docs[-2], f"ahead {at}\n\nbehind {at}"]
    found = by_id(linechunks.drop_repeated_chunks(table(spark, docs)))
    assert [found[at].text for at in range(len(docs))] == want


def test_repeated_lines_within_a_text(spark):
    docs = ["x\nx", "x\nx\nx\ny\n", "a\nb\nc\na\nb\nd", "\na\nb\n\n", "b\nd"]
    found = by_id(linechunks.drop_repeated_chunks(table(spark, docs)))
    assert [found[at].text for at in range(len(docs))] == ["x\nx", "y\n", "a\nb\nc\nd", "", ""]


def test_languages_are_told_apart(spark):
    words = {"aa": "the and with from of is to", "bb": "der und mit von ist zu nicht", "cc": "le et avec de est pour une"}
    rows = []
    for at in range(240):
        lang = sorted(words)[at % 3]
        rows.append((at, " ".join(random.Random(at).choices(words[lang].split(), k=40)), lang))
    rows += [(900, None, "aa"), (901, "123 !?", "bb"), (902, "", None), (903, "½ ² Ⅷ", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = by_id(language.identify_languages(docs))
    held = [row for row in rows if found[row[0]].held_out and row[0] < 900]
    assert held and all(found[doc_id].lang_pred == lang for doc_id, _, lang in held)
    assert all((found[n].lang_pred, found[n].score) == ("und", 0.0) for n in (900, 901, 902, 903))
    assert all(found[n].held_out == (zlib.crc32(str(n).encode()) % 3 == 1) for n in found)
    assert by_id(language.identify_languages(docs.limit(0))) == {}


def test_cotraining_on_held_documents(spark):
    rows, labels = [], []
    for at in range(300):
        good = at % 3 > 0
        rows.append((at, prose(at, 60) if good else "BUY NOW!!! $$$ 999 " * 12, "xx", "good" if good else "bad", 1, 1, ""))
        if at < 150:
            labels.append((at, int(good)))
    docs = spark.createDataFrame([*rows, (999, None, None, None, None, None, None)], SCHEMA)
    found = by_id(cotraining.score_documents(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")))
    assert len(found) == 301 and all(found[at].kept == (at % 3 > 0) for at in range(150, 300))


def test_a_rare_source_gets_pseudo_labels(spark):
    rows = [(at, "rare" if at % 1000 == 7 else "common", at / 10_000, at / 10_000) for at in range(10_000)]
    scored = spark.createDataFrame(rows, "doc_id bigint, source string, by_text double, by_metadata double")
    taught = cotraining.surest_documents(scored, 0.5, 20).collect()
    assert len(taught) == 40 and {row.label for row in taught} == {0, 1}
    assert {row.doc_id for row in taught if row.doc_id % 1000 == 7} == {7}
    assert all((row.doc_id < 600) == (row.label == 0) for row in taught)


def test_elements_are_known_by_their_whole_name():
    page = "<p>a</p><svg-icon>b</svg-icon><svg viewBox='0 > 1'/><p>c</p><button type=x>no</button><select/><p>d</p><svg><text>no</text></svg>"
    assert [block.text for block in pages.read_blocks(page)] == ["a", "b", "c", "d"]


def test_an_article_is_found_without_telling_names():
    """The labeller learns from pages with named parts and then reads others whose parts have none."""
    chance = random.Random(8)

    def page(article):
        body = [prose(chance.random(), chance.randint(8, 60)).strip().replace("\n", " ") + "." for _ in range(chance.randint(2, 7))]
        text = "".join(f"<p>{part}</p>" for part in body)
        return f"<nav><a href=x>Home</a> <a href=y>News</a></nav><{article}>{text}</{article}><footer>All rights reserved</footer>", body

    model = pages.train_labeller([page("article")[0] for _ in range(200)])
    found = wanted = 0
    for _ in range(60):
        markup, body = page("div")
        blocks = pages.read_blocks(markup)
        odds = model.odds(*pages._padded([pages.block_vectors(blocks)]))[:, 0]
        chosen = {" ".join(block.text.split()) for block, value in zip(blocks, odds) if value > 0}
        found += sum(" ".join(part.split()) in chosen for part in body)
        wanted += len(body)
        assert not chosen & {"Home News", "All rights reserved"}
    assert found >= 0.9 * wanted


def test_all_names_of_an_element_are_read():
    names = [f"utility-{n}" for n in range(20)]
    (block,) = pages.read_blocks(f'<article><div class="{" ".join(names)} comments"><p>Nice.</p></div></article>')
    assert block.path == ("article", "div", *names, "comments", "p")
    assert pages.named_part(block.path) == 0


def test_main_text(spark):
    chance, rows = random.Random(4), []
    for at in range(120):
        body = "".join(f"<p>{prose(at * 9 + n, chance.randint(5, 40)).strip()} &amp; so</p>" for n in range(chance.randint(1, 6)))
        rows.append((at, f"u{at}", f"<nav><a href=x>Home</a></nav><script>var p='</p>'</script><article>{body}</article><footer>end</footer>"))
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "e", "")], "page_id bigint, url string, html string")
    found = {row.page_id: row for row in pages.extract_main_text(docs).collect()}
    for at, _, page in rows:
        want = "\n".join(b.text for b in pages.read_blocks(page) if "article" in b.path)
        assert found[at].text == want and found[at].n_chars == len(want)
    assert (found[500].text, found[501].text, found[500].n_chars) == ("", "", 0)


def test_likely_members_loses_none_and_drops_most(spark):
    ids = spark.range(-3000, 3000, 3).selectExpr("id AS wanted")
    rows = spark.range(-50_000, 50_000).selectExpr("id AS node", "string(id) AS text")
    found = {row.node for row in stages.likely_members(rows, "node", ids).collect()}
    assert found >= set(range(-3000, 3000, 3))
    assert len(found) < 2100
    assert stages.likely_members(rows, "node", ids.limit(0)).isEmpty()


def test_findings_reach_their_documents_and_no_other(spark):
    docs = spark.createDataFrame([(n or None, f"text {n}") for n in range(2000)], "doc bigint, text string")
    found = docs.where("doc IS NULL OR doc % 100 = 0").selectExpr("doc AS found_in", "text AS seen")
    rows = stages.add_findings(docs, "doc", found, "found_in").collect()
    assert len(rows) == 2000
    assert all(row.seen == (row.text if row.doc is None or row.doc % 100 == 0 else None) for row in rows)
