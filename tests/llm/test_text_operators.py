"""The text operators against plain Python versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levyaudit.llm import (
    chat_format, hamming_search, html_text, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules, token_files,
)
from levyaudit.llm.tokens import TextEncoder, read_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice(["an", "the", "ör", "it", "ou", "sh", "ed", "ly"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def documents():
    """Prose with near copies, exact copies and texts that are null, blank, tiny, odd or long."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "  \n\t ", "a", "a a a a a a", "A b　c  d\n\n e", "it's don't <|endoftext|> x", "é́ 中文 12,5%"]
    for _ in range(25):
        base = prose(rng, rng.randint(40, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            other = list(base)
            for _ in range(rng.randint(0, 9)):
                other[rng.randrange(len(other))] = rng.choice(["new", "words", "here"]) + str(rng.randint(0, 99))
            texts.append(" ".join(other))
    texts.append(" ".join(prose(rng, 9000)))
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame(documents, DOCS).repartition(3)


@pytest.mark.parametrize("control_ids", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_ids_of_the_whole_text(documents, name, control_ids):
    whole = Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = not control_ids
    encoder = TextEncoder(read_definition(tokenizer_path(name)), control_ids)
    texts = [row[1] for row in documents] + ["Tab\there, (a) \x85 b cß'S ΣΣ.", "x" * 5000, "end.<|endoftext|>Next a<|endoftext|> b <|endoftext|><|endoftext|>"]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packed_sequences_hold_every_id_once_within_all_limits(docs, documents):
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    sequences = packing.pack_examples(docs, definition, 2, limits, prompt_col="source").collect()
    encode = TextEncoder(definition).encode
    wanted = {r[0]: np.frombuffer(encode([r[3]])[0] + encode([r[1]])[0] + b"\2\0\0\0", dtype="<u4") for r in documents}
    found = {i: np.zeros(len(ids), dtype=int) for i, ids in wanted.items()}
    for row in sequences:
        ids, at = np.frombuffer(row.ids, dtype="<u4"), 0
        assert len(ids) <= 256 and len(row.segments) <= 5 and sum(s.loss_tokens for s in row.segments) <= 200
        for s in row.segments:
            assert s.offset == at and s.doc_tokens == len(wanted[s.doc_id])
            assert (ids[at : at + s.length] == wanted[s.doc_id][s.start : s.start + s.length]).all()
            found[s.doc_id][s.start : s.start + s.length] += 1
            at += s.length
        assert at == len(ids)
    assert all((n == 1).all() for n in found.values())
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_packing_leaves_little_room_unused(docs):
    pieces = packing.packed_pieces(packing.pack_examples(docs.coalesce(1), read_definition(tokenizer_path("word_bpe_49k.json")), 2, packing.Limits(512)))
    sizes = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sorted(sizes)[1:] == [512] * (len(sizes) - 1)


@pytest.mark.parametrize("length", [1, 5, 20])
def test_short_examples_fill_sequences(length):
    examples = [packing.Example(i, np.arange(length), 0) for i in range(20_000 // length)]
    sizes = [sum(n for _, _, n in sequence) for sequence in packing.pack(iter(examples))]
    assert sizes == [4096] * 4 + [20_000 - 4 * 4096]


def test_token_files_read_back_every_document(spark, docs, documents, tmp_path):
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    token_files.write_token_files(docs, str(tmp_path / "ids"), definition, 2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    at = 0
    for doc_id, text, *_ in documents:
        ids = TextEncoder(definition).encode([text])[0] + b"\2\0\0\0"
        assert (rows[doc_id].start, rows[doc_id].n_tokens, bytes(rows[doc_id].ids)) == (at, len(ids) // 4, ids)
        at += len(ids) // 4


def test_blocks_decode_alone_and_damage_is_found():
    ids = np.random.default_rng(1).zipf(1.3, 80_000).clip(max=60_000).astype("<u4")
    symbols, frequencies = token_files.frequency_table(ids)
    coded = token_files.encode_blocks(ids, symbols, frequencies)
    assert (token_files.decode_blocks(coded, symbols, frequencies) == ids).all()
    assert (token_files.decode_blocks(coded[1:2], symbols, frequencies) == ids[32_768:65_536]).all()
    # deliberately corrupted
    coded[1]["words"] = coded[1]["words"][:100] + b"\xff\x00" + coded[1]["words"][102:]
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_blocks(coded, symbols, frequencies)


def reachable(sets: dict, linked) -> dict:
    """Least key reachable from each key over ``linked`` pairs."""
    label = {k: k for k in sets}
    keys = sorted(sets)
    changed = True
    links = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1 :] if linked(sets[a], sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_comparing_all_pairs(docs, documents, size):
    sets = {}
    for doc_id, text, *_ in documents:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        width = min(size, len(words))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    label = reachable(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b))
    rows = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_large_groups_are_searched_in_blocks(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicate_groups(docs, 2).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    assert sorted(near_duplicates.near_duplicate_groups(docs, 2).collect()) == whole


def test_packed_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = np.sort(pool[:1000]), np.sort(pool[200:1200])  # 800 of 1200
    sketch = [near_duplicates.pack_low_bits(near_duplicates.minima(s)) for s in (a, b, np.sort(pool[2000:]))]
    close, far = near_duplicates.estimated_similarity(sketch[0], np.stack(sketch[1:]))
    assert abs(close - 2 / 3) < 0.16 and abs(far) < 0.16


def test_line_groups_find_repeated_and_edited_lines(spark):
    rng = random.Random(2)
    base = " ".join(prose(rng, 40))
    edited = base.replace(base.split()[20], "changed", 1)
    rows = [(1, f"{base}\n\nother text of its own"), (2, f"first words\n{base}\n{edited}"), (3, "first words\nfirst words\n \n"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.kept) for r in line_dedup.line_groups(docs).collect()}
    assert got == {
        (1, 0): (1, 0, True), (1, 2): (1, 2, True), (2, 0): (2, 0, True), (2, 1): (1, 0, False), (2, 2): (1, 0, False),
        (3, 0): (2, 0, False), (3, 1): (2, 0, False),
    }
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "first words", 3: " \n", 4: None, 5: ""}


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "first words here\nsecond words here"), (2, "first words here\nsecond words here"), (2, "nothing like them\nat all"), (None, "at all"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = sorted((r.doc_id or 0, r.text) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert left == [(0, "alone"), (0, "at all"), (1, rows[0][1]), (2, ""), (2, "nothing like them")]


def test_lines_are_compared_by_all_their_characters(spark):
    # made-up addresses and sentences
    lines = [
        "https://example.org/harbour/tides", "https://example.org/orchard/apples-and-pears", "0000000000000017", "0000000000429461",
        "今天天气很好我们去公园散步", "今天天气很好我们在家里看书写字", "Andththwhwh.", "Andththwhes.", "abc", "abd",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == dict(enumerate(lines))


def test_lines_unlike_their_first_leader_are_compared_with_each_other(spark):
    sets = {1: range(10), 2: range(100, 110), 3: range(100, 111), 4: range(200, 210), 5: range(199, 210)}
    members = spark.createDataFrame([(7, k, len(v)) for k, v in sets.items()], "band bigint, line_key bigint, size int")
    shingles = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "line_key bigint, line array<int>")
    links = {tuple(sorted(r)) for r in line_dedup._links(members, shingles, 0.8, shingles=lambda line: line).collect()}
    assert links == {(2, 3), (4, 5)}


def test_line_groups_equal_a_search_over_all_pairs(spark):
    """A few hundred lines made of one another by small edits, and short ones."""
    rng = random.Random(9)
    lines = [" ".join(prose(rng, rng.randint(1, 30))) for _ in range(60)] + ["ab", "abc", "a", "一二三四五六七八九十", "一二三四五六七八九十."]
    for _ in range(240):
        line = rng.choice([x for x in lines if x])
        at = rng.randrange(len(line))
        lines.append(rng.choice([line, line[:at] + "q" + line[at:], line[:at] + line[at + 1 :], line[at:] or "x", f"{line} {rng.choice(lines[:60])}"]))
    lines = [x for x in lines if x.strip()]
    sets = [frozenset(x[i : i + 5] for i in range(max(1, len(x) - 4))) for x in lines]
    parent = list(range(len(lines)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for b in range(len(lines)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = {n: root(n) for n in range(len(lines))}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    found = {r.doc_id: r.first_doc_id for r in line_dedup.line_groups(docs).collect()}
    assert sum(found[n] != expected[n] for n in expected) <= 0.02 * len(lines)  # a pair at the threshold is met with probability 0.99
    assert all(expected[found[n]] == expected[n] for n in expected)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    # source a is far too small for its share
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), "en", rng.choice(["b", "b", "b", "c", None]) if i > 20 else "a", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.schedule(docs, (1, 2, 3)).collect()
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in ("a", "b", "c", None)}
    total, weights, full = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, None: 1}, set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        share = {s: rest * w / sum(w for t, w in weights.items() if t not in full) for s, w in weights.items() if s not in full}
        above = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not above:
            break
        full |= above
    target = share | {s: 3 * sizes[s] for s in full}
    for source, size in sizes.items():
        own = [r for r in plan if r.source == source]
        assert own[0].mix_source_size == size and own[0].mix_target == pytest.approx(target[source])
        assert abs(sum(r.mix_size * r.mix_passes for r in own) - target[source]) <= 15
        assert max(r.mix_passes for r in own) <= 3
    mixed = mixing.mix_sources(docs, (1, 2, 3))
    assert mixed.columns == docs.columns
    assert mixed.collect() == mixing.mix_sources(docs.repartition(5), (1, 2, 3)).collect()


def test_event_logs_fold_into_final_messages(spark):
    # made-up chat events
    log = [
        (1, 1, 0, "message", "user", "hi"), (1, 2, 1, "message", "assistant", ""), (1, 3, 1, "delta", None, "Hel"), (1, 4, 1, "delta", None, "lo"),
        (1, 5, 2, "message", "user", "more"), (1, 6, 1, "regenerate", "assistant", "Good "), (1, 7, 1, "delta", None, "day"),
        (1, 8, 2, "message", "user", "again"), (2, 1, 0, None, "user", None), (2, 2, 0, "edit", "user", "b<|im_end|>"),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message bigint, kind string, role string, text string")
    final = sorted(tuple(r) for r in chat_format.final_messages(events).collect())
    assert final == [(1, 0, "user", "hi"), (1, 1, "assistant", "Good day"), (1, 2, "user", "again"), (2, 0, "user", "b<|im_end|>")]


def test_formatted_turns_read_back_exactly(spark):
    # made-up turns, some with control strings
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x|>", "<\\\\|", "", None, "a\nb\n", "\U0001f600<|"]
    turns = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in texts for r in ("user", "assistant", "odd\nrole", None))]
    table = spark.createDataFrame(turns + [(2, None, "assistant", "x"), (2, 5, "assistant", "y")], "conv_id bigint, turn int, role string, text string")
    out = chat_format.format_conversations(table)
    read = {r.conv_id: r for r in out.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                             chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [(role or "", text or "") for _, _, role, text in turns]
    assert read[1].formatted.count("<|im_start|>") == len(turns)
    assert read[1].loss == "".join(text or "" for _, _, role, text in turns if role == "assistant") and read[2].loss == "yx"


def test_main_text_of_pages():
    article = (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body><nav><ul><li><a href=/x>Menu</a></ul></nav>"
        "<div class='ad'>Buy this now for the best of all.</div><article><h1>A &amp; B</h1><p><b>One\n  two.<br><p>Short.</p>"
        "<section class='comments'><p>I think that this is the best article of the year, and it is what we want to read on.</p></section>"
        "</article><footer>&copy; us</footer>"
    )
    assert html_text.main_text(article) == "A & B\nOne two.\nShort."
    long = "This is the text of the page and it is long enough that the rules can decide it by the words in it."
    plain = f"<div id=menu><a>a</a></div><h2>Title</h2><div><p>{long}</p><p>So be it.</p></div><form><p>{long}</p></form><p class=cookie-notice>{long}"
    assert html_text.main_text(plain) == f"Title\n{long}\nSo be it."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "just words", "1 < 2 &lt; 3")] == ["", "", "", "just words", "1 < 2 < 3"]


def test_main_text_keeps_the_whole_article():
    """Names that only contain a word for page furniture, linked paragraphs and teaser cards, all made up."""
    long = "This is the text of the page and it is long enough that the rules can decide it by the words in it."
    linked = f"See <a href=/1>{long}</a> and <a href=/2>{long}</a>."
    page = (
        "<nav><a href=/>home</a></nav><article><div class='article-header'><h1>Title</h1></div><h2 class=section-header>One</h2>"
        f"<p>{long}</p><h2 id=related-work>Two</h2><p id=share-prices>Prices rose.</p><p>{linked}</p>"
        f"<div class='share-buttons'>Tell others</div><div class=ad>{long}</div><ul class='related-posts'><li>{long}</ul>"
        f"<section id=comments><p>{long}</p></section></article><div class=sidebar>{long}</div>"
    )
    assert html_text.main_text(page).split("\n") == ["Title", "One", long, "Two", "Prices rose.", f"See {long} and {long}."]
    assert html_text.main_text(f"<body class=page><div class=ad-free><p>{long}</p></div><div class=ad-slot><p>{long}</p></div>") == long
    teaser = "<article class=card><h3>Elsewhere</h3><p>Read on.</p></article>"
    assert html_text.main_text(f"<div><p>{long}</p><p>{long}</p></div><hr>{teaser}").startswith(f"{long}\n{long}")


def test_main_text_keeps_other_languages_code_and_tables():
    russian = "Весной река поднялась выше старого моста, поэтому жители деревни переправлялись через неё на лодках. " * 3
    polish = "Wiosną rzeka podniosła się ponad stary most, więc mieszkańcy wsi przeprawiali się przez nią łodziami. " * 3
    chinese = "春天河水涨过了旧桥，村民们只好划船过河，孩子们每天早晨都在岸边等船。" * 7
    menu = "<nav><a href=/>x</a></nav>"
    for text in (russian, polish, chinese):
        assert html_text.main_text(f"{menu}<h1>1</h1><p>{text}</p><p>{text}</p>") == "\n".join(["1", text.strip(), text.strip()])
    english = "This is the text of the page and it is long enough that the rules can decide it by the words in it."
    code, cell = "total = sum(values[k] * weight[k]); " * 8, "Oslo 14.2 Bergen 11.8 Tromsø 3.9 " * 8
    page = f"{menu}<p>{english}</p><pre>{code}</pre><table><tr><td>{cell}</table><p>{russian}</p>"
    assert html_text.main_text(page) == "\n".join([english, code.strip(), cell.strip(), russian.strip()])
    keywords = "cheap flights hotels rental cars insurance " * 6
    assert html_text.main_text(f"<p>{english}</p><p>{keywords}</p>") == english


def test_quality_counts_equal_plain_counting(spark, documents):
    extra = ["x x x y x x x", "same line\nsame line\n\n\nsame line \nother", "a b c d a b c", "#* $%&|<> é中", "SHOUTING WORDS " * 40 + "end"]
    rows = [(r[0], r[1]) for r in documents] + [(1000 + i, t) for i, t in enumerate(extra)]
    out = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(out) == len(rows)
    for doc_id, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 5000 else None
        row = out[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert again is None or row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 50 or 2 * row.n_repeat_words > row.n_words) and not (row.base_failed and row.kept)


def test_co_trained_model_separates_held_out_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        good = rng.random() < 0.7
        text = " ".join(w if good else w + rng.choice(["###", "$$$"]) for w in prose(rng, rng.randint(5, 60)))
        rows.append((i, text, "en", "web" if rng.random() < (0.9 if good else 0.2) else "feed", len(text)))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", "xx", "", 0)], DOCS)
    truth = dict(labels)
    model = quality_model.train_quality_model(docs, spark.createDataFrame(labels[:300], "doc_id bigint, quality int"))
    out = {r.doc_id: r for r in quality_model.score_quality(docs, model).collect()}
    assert len(out) == 902
    assert np.mean([out[i].good == bool(truth[i]) for i in range(300, 900)]) > 0.97
    unlabelled = quality_model.train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality_model.score_quality(docs, unlabelled).select("quality_score").distinct().count() == 1


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(0, 1 << 32, (20, 2), dtype=np.uint64)
    codes = [((int(a) << 32 | int(b)) ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 62, 4)))) for a, b in centres[rng.integers(0, 20, 400)]]
    codes += [codes[0]] * 50
    rows = [(i, code.to_bytes(8, "little")) for i, code in enumerate(codes)] + [(None, b"\0" * 8), (999, None)]
    table = spark.createDataFrame(rows, "id bigint, code binary")
    got: dict[int, list] = {}
    for r in hamming_search.nearest_codes(table.where("id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    assert got == {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7] for q in range(0, len(codes), 20)}


def test_empty_tables_and_extra_columns(spark):
    empty = spark.createDataFrame([], DOCS + ", size int, bucket int, target int, source_size int")
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    for frame in (
        near_duplicates.near_duplicate_groups(empty), line_dedup.remove_repeated_lines(empty), mixing.mix_sources(empty, (1, 2)),
        packing.pack_examples(empty, definition, 2), quality_rules.apply_quality_rules(empty),
        html_text.extract_text(empty.withColumnRenamed("text", "html")),
    ):
        assert frame.collect() == []
    clash = spark.createDataFrame([(1, "a b", "en", "s", 3, 7, 8, 9, 10)], empty.schema)
    assert line_dedup.remove_repeated_lines(clash).collect() == clash.collect()
    assert mixing.mix_sources(clash, (1,)).collect() == clash.collect()
    assert zlib.crc32(packing.pack_examples(clash, definition, 2).first().ids)
