import random

from clicktrail.llm import chunks


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 9))) for _ in range(n))


def test_repeated_passages_stay_once(spark):
    passage = words(0, 70)
    own = {i: (words(100 + i, 90), words(200 + i, 60)) for i in range(1, 9)}
    rows = [(i, f"{a} {passage} {b}", i) for i, (a, b) in own.items()]
    rows += [(20, words(300, 200), 0), (21, None, 0), (22, "", 0), (23, words(300, 200), 0), (24, f"{words(1, 40)} " * 3, 0), (None, words(300, 200), 0), (25, "x" * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = {r.doc_id: r for r in chunks.without_repeats(docs).collect()}
    assert len(got) == len(rows) and got[1].text == rows[0][1]
    core = passage.split()[20:50]
    for i in range(2, 9):
        a, b = own[i]
        assert " ".join(core) not in got[i].text and a[:-60] in got[i].text and b[60:] in got[i].text
    assert got[20].text == rows[8][1] and got[21].text is None and got[22].text == "" == got[23].text == got[None].text
    assert got[24].text.count(" ".join(words(1, 40).split()[10:30])) == 1 and len(got[25].text) <= 5000


def test_borders_do_not_move_with_text_before(spark):
    text = words(5, 400).encode()
    moved = b"some words before " + text
    a, b = chunks.borders(text, 4), chunks.borders(moved, 4) - 18
    assert set(a[a > 16]) == set(b[b > 16])


def test_passages_without_spaces_stay_once(spark):
    def signs(seed, n, first, last):
        return "".join(map(chr, random.Random(seed).choices(range(first, last), k=n)))

    # Random characters made up for the test: Chinese, then Thai.
    for first, last in ((0x4E00, 0x9000), (0x0E01, 0x0E2F)):
        passage = signs(0, 300, first, last)
        rows = [(i, signs(2 * i, 150 + i, first, last) + passage + signs(2 * i + 1, 200, first, last)) for i in range(1, 5)]
        rows.append((9, passage))
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: r.text for r in chunks.without_repeats(docs).collect()}
        assert got[1] == rows[0][1]
        for i, text in rows[1:4]:
            assert passage[80:220] not in got[i] and got[i].startswith(text[:100]) and got[i].endswith(text[-120:])
        assert len(got[9]) < 80


def test_text_made_of_common_phrases_stays_whole(spark):
    """Every phrase of it is in an earlier document, but no 20 words in a row are."""
    phrases = [words(i, 14) for i in range(12)]
    rows = [(i, f"{words(50 + i, 30)} {p} {words(80 + i, 30)}") for i, p in enumerate(phrases)]
    rows.append((99, " ".join(phrases)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in chunks.without_repeats(docs).collect()} == dict(rows)


def test_cuts_against_all_stretches_of_words(spark):
    """What goes has been seen before in stretches of 20 words, and no long seen stretch is left."""
    rng = random.Random(8)
    common = [words(1000 + i, rng.randint(5, 90)) for i in range(25)]
    rows = [(i, " ".join(rng.choice([*common, words(7 * i + j, 30)]) for j in range(12))) for i in range(60)]
    got = {r.doc_id: r.text for r in chunks.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, text in rows:
        own = text.split()
        stretches = [tuple(own[at : at + 20]) for at in range(len(own) - 19)]
        before, repeated = set(seen), [False] * len(own)
        for at, stretch in enumerate(stretches):
            if stretch in before:
                repeated[at : at + 20] = [True] * 20
            if at >= 19:
                before.add(stretches[at - 19])
        seen |= set(stretches)
        left, at = got[i].split(), 0
        run = 0  # repeated words left in a row
        for word, again in zip(own, repeated):
            stays = at < len(left) and left[at] == word
            assert stays or again
            at += stays
            run = run + 1 if stays and again else 0
            assert run < 60
        assert at == len(left)


def test_long_texts_and_rows_without_id(spark):
    long = words(3, 200_000)
    rows = [(1, long), (2, f"new {long}"), (None, words(4, 50)), (None, words(5, 50)), (None, words(4, 50))]
    got = chunks.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.doc_id or 9, len(r.text)) for r in got)
    assert texts[0] == (1, len(long)) and texts[1][1] < 300 and [n for _, n in texts[2:]] == sorted(len(t) for _, t in rows[2:])


def test_empty_table(spark):
    assert chunks.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
