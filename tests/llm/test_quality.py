import pydoc_data.topics
import random
import re
from collections import Counter

import pytest

from habitscope.llm import jobs, quality
from tests.llm.samples import by_id, corpus, prose, texts_of


PARAGRAPHS = [
    """हमारे गाँव के पास एक छोटी नदी बहती है, जिसके किनारे आम और नीम के पुराने पेड़ खड़े हैं। गर्मियों की छुट्टियों में बच्चे वहाँ सुबह से शाम तक खेलते
रहते थे और बड़े लोग छाया में बैठकर खेती, मौसम तथा बाज़ार की बातें करते थे। बरसात आने पर पानी इतना बढ़ जाता था कि लकड़ी का पुल डूब जाता और डाकिया दो दिन तक
चिट्ठियाँ नहीं ला पाता था। अब सरकार ने पक्की सड़क बना दी है, इसलिए स्कूल जाना आसान हो गया है, लेकिन दादी कहती हैं कि पुराने रास्ते की मिट्टी की खुशबू कहीं और नहीं मिलती।""",
    """Весной, когда на реке трогался лёд, весь город выходил на набережную посмотреть, как тяжёлые глыбы медленно плывут к морю. Дети спорили, чья
льдина первой дойдёт до моста, а старики вспоминали наводнение, после которого пришлось заново строить рынок и половину улиц. Мой дед работал тогда
на почте и развозил письма на лодке; он говорил, что никогда больше не видел столько вежливых людей сразу. Теперь берег одет в камень, вода стоит
высоко только в апреле, но привычка приходить сюда осталась у каждого, кто здесь вырос.""",
    """Το μικρό καφενείο στην πλατεία άνοιγε πριν ακόμη ξημερώσει, γιατί οι ψαράδες ήθελαν κάτι ζεστό προτού βγουν στη θάλασσα. Ο ιδιοκτήτης γνώριζε
όλους με το όνομά τους και θυμόταν ποιος έπινε σκέτο και ποιος με πολλή ζάχαρη. Το χειμώνα, όταν ο άνεμος κρατούσε τις βάρκες δεμένες, κάθονταν γύρω
από τη σόμπα, διάβαζαν παλιές εφημερίδες και μάλωναν για την πολιτική. Σήμερα το μαγαζί το έχει η εγγονή του, που έβαλε βιβλία στους τοίχους, μα άφησε
το ίδιο ξύλινο τραπέζι δίπλα στο παράθυρο.""",
]


def plain_counts(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, repeats = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": repeats,
            "n_repeat_words": len(inside), "base_failed": len(words) < 50 or 100 * len(inside) > 50 * len(words)}


@pytest.mark.parametrize("source", ["odd", "table"])
def test_counts_equal_a_plain_count(spark, data_dir, source):
    docs = corpus(spark) if source == "odd" else jobs.table(spark, str(data_dir / "sf0.001"), "documents")
    found, texts = by_id(quality.score_quality(docs)), texts_of(docs)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        want = plain_counts(text)
        assert {k: found[i][k] for k in want} == want, i
        assert not (found[i]["kept"] and want["base_failed"])


def test_bands_reject_repetition_and_noise_and_keep_prose(spark):
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    noise = " ".join("".join(pick.choices(letters, k=30)) for _ in range(100))
    varied = " ".join("".join(pick.choices("etaoinshr", k=pick.randint(2, 9))) for _ in range(600))
    table = "".join(f"row {i} of the same old table\n" for i in range(400))
    kept = [by_id(quality.score_quality(corpus(spark, [noise, varied, table])))[i]["kept"] for i in range(3)]
    assert kept == [False, True, False]


def test_compression_separates_labelled_junk_from_good_texts(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = quality.score_quality(jobs.table(spark, folder, "documents")).where("not base_failed").join(jobs.table(spark, folder, "labels"), "doc_id")
    kept = {label: [r["kept"] for r in found.where(f"quality = {label}").collect()] for label in (0, 1)}
    assert all(kept[1]) and len(kept[1]) > 300
    assert sum(kept[0]) < 0.4 * len(kept[0])


def test_real_prose_is_kept(spark):
    """Manual pages, and plain paragraphs in languages whose letters take several bytes."""
    found = by_id(quality.score_quality(corpus(spark, list(pydoc_data.topics.topics.values()))))
    kept = [r["kept"] for r in found.values() if not r["base_failed"]]
    assert len(kept) > 50 and sum(kept) >= 0.95 * len(kept)
    assert all(r["kept"] for r in by_id(quality.score_quality(corpus(spark, PARAGRAPHS))).values())


def test_filter_keeps_all_columns_and_only_kept_rows(spark):
    docs = corpus(spark, [None, prose(1, 20), " ".join("".join(random.Random(i).choices("etaoinshr", k=6)) for i in range(300))])
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert [r.asDict() for r in kept.collect()] == [r.asDict() for r in docs.where("doc_id = 2").collect()]


def test_empty_table(spark):
    docs = corpus(spark).limit(0)
    assert quality.score_quality(docs).count() == 0 == quality.keep_good(docs).count()
