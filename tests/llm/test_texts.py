"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tickerflow.llm import byte_pairs, language, packing, personal_data, quality, simhash

DOCS = "doc_id long, text string, lang string, id string, node string"
ODD_TEXTS = [None, "", " ", "\n\t ", "one", "ONE", "one two three", "é ü 漢字 🙂", "a" * 30_000, "x y " * 9000,
             "1" * 5000, "tab\there  and\n\nthere", "'s don't WE'LL", "\0 nul", "<|endoftext|> marks"]


def texts(count: int = 60) -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["river", "stone", "light", "over", "under", "green", "walks", "slowly", "house", "seven"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) for _ in range(count)]
    near = [t.replace("river", "stream", 1) for t in base[:20]]
    return ODD_TEXTS + base + near + base[:10]


def frame(spark, values):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in enumerate(values)], DOCS)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_simhash_components_match_all_pairs(spark):
    values = texts()
    prints = [plain_fingerprint(t) for t in values]
    rows = simhash.near_duplicate_components(frame(spark, values)).collect()
    expected = plain_components(prints, 4)
    assert {r["id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in rows} == {
        i: (p, c) for i, (p, c) in enumerate(zip(prints, expected))}


def test_simhash_links_in_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_PART", 5)
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [prints[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)]
    prints = sorted(set(prints))
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    links = [(r[0] % 2 ** 64, r[1] % 2 ** 64) for r in simhash.near_links(rows).collect()]
    root = {p: p for p in prints}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {p: low if r == high else r for p, r in root.items()}
    assert [prints.index(root[p]) for p in prints] == plain_components(prints, 4)


def test_personal_data_matches_plain_patterns(spark):
    values = ODD_TEXTS + [
        "write to jo.do+x@mail.example.com_a@b.cd now", "host 10.0.0.255 and 1.2.3.256 or 1.2.3.4.5.6.7.8",
        "card 4539 1488 0343 6467, 4539148803436468 and 12345678901234567890123", "call +1 (017) 555-7713 or +49 1",
        "iban DE89 3704 0044 0532 0130 00 account", "é🙂 4539148803436467", "ssn 123-45-6789", "part 123-45-6789"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "card":
            doubled = [int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "phone": 9 <= len(digits) <= 15}[kind]

    rows = personal_data.find_personal_data(frame(spark, values), ["doc_id"]).collect()
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows}
    for i, text in enumerate(values):
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [s for s in found[i] if s[0] in plain] == expected
    assert [s[0] for s in found[len(values) - 4]] == ["iban"]
    assert [s[0] for s in found[len(values) - 2]] == ["national_id"] and not found[len(values) - 1]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, not real accounts; the codes before them are made up.
    german, british, french = "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"
    values = [(f"{german} Bank", [german]), ("DE89370400440532013000 Konto", ["DE89370400440532013000"]),
              (f"é🙂 {german} BIC X", [german]), (f"paid to {german} 12 May", [german]), (f"{french} A", [french]),
              (f"{german} {british} {german}", [german, british, german]), (f"AT12 {german} Bank", [german]),
              (f"{german}0", []), ("DE88 3704 0044 0532 0130 00 Bank", [])]
    docs = frame(spark, [text for text, _ in values])
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()}
    for i, (text, numbers) in enumerate(values):
        assert [text[s["start"]:s["end"]] for s in found[i] if s["kind"] == "iban"] == numbers
        for number in numbers:
            text = text.replace(number, "[IBAN]")
        assert redacted[i] == text


def test_redaction_keeps_clean_texts(spark):
    values = [None, "", "clean text 12", "mail a@b.cd and 4539148803436467."]
    rows = personal_data.redact_personal_data(frame(spark, values)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [*values[:3], "mail [EMAIL] and [CARD]."]


def test_byte_pairs_match_the_reference_encoder(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    encoder = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    values = texts()
    rows = byte_pairs.round_trip_digests(frame(spark, values)).collect()
    for row in rows:
        text = values[row["id"]] or ""
        ids = encoder.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    encoded = byte_pairs.encode_documents(frame(spark, values))
    assert {r["id"]: r["text"] for r in byte_pairs.decode_documents(encoded).collect()} == {
        i: t or "" for i, t in enumerate(values)}


def test_packing_is_gapless_and_tight(spark):
    values = texts()
    rows = packing.pack_documents(frame(spark, values), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = set()
    for i, text in enumerate(values):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, k // 256, k, len(ids[k:k + 256]), zlib.crc32(ids[k:k + 256].tobytes()))
                     for k in range(0, len(ids), 256)}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    filled = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 256
    assert len(filled) <= -(-sum(filled.values()) // 256) + 1


def test_fullest_combination_matches_every_subset():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))]
        room, counts = rng.randint(0, 30), np.bincount(lengths, minlength=31)
        sums = {0}
        for length in lengths:
            sums |= {s + length for s in sums}
        taken = packing.fullest_combination(counts, room)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[k] for k, n in taken.items())


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["wolun", "kolu", "lomu"], "bb": ["sitre", "ersti", "tries"]}
    made = [(i, " ".join(rng.choices(words[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    rows = spark.createDataFrame(made + [(500, None, "aa"), (501, "12 !", "bb"), (502, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.fit_language_model(rows.where("doc_id < 80"), "text", "lang", 20)
    found = {r["doc_id"]: r for r in language.identify_languages(rows, model, ["doc_id"]).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in made if i >= 80)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (500, 501, 502))
    assert language.fit_language_model(rows.where("false"), "text", "lang") is None


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    made = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60)]
        made.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "$$" for w in words[:8] * 7), int(i % 3 > 0)))
    rows = spark.createDataFrame(made + [(900, None, None), (901, "", None)], "doc_id long, text string, label int")
    described = quality.document_statistics(rows, ["doc_id", "label"])
    model = quality.fit_quality_model(described.where("doc_id < 200"))
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(described, model, ["doc_id"]).collect()}
    assert all((found[i] > 0.5) == bool(label) for i, _, label in made if i >= 200)
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert quality.fit_quality_model(described.where("false")) is None


def test_isotonic_pools_violators():
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 3, 1])).tolist() == [0.1, 0.35, 0.35, 0.9]


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).where("false")
    assert simhash.near_duplicate_components(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert byte_pairs.round_trip_digests(empty).count() == 0
    assert personal_data.find_personal_data(empty, ["doc_id"]).count() == 0


def test_words_of_letters_go_to_the_merges_directly():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    text = "The élan naïve ÀÉÎ straße ª µ zzyzx ÿ"
    want = words.tokenizer.encode(text, add_special_tokens=False).ids
    words.tokenizer = None
    assert np.frombuffer(words.encode(text.encode()), np.uint32).tolist() == want
