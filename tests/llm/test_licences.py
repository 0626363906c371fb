import random
import re

from barlytics.llm.licences import NOTICES, PHRASES, WORD, scan_licences
from tests.llm.rows import documents, words


def slow_scan(text, templates):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    found = re.findall(WORD, lower)
    return found, {
        (k, s) for k, t in enumerate(templates) for s in range(-len(t.words), len(found))
        if sum(0 <= s + i < len(found) and found[s + i] == w for i, w in enumerate(t.words)) >= t.needed
        and all(0 <= s + i < len(found) and found[s + i] == t.words[i] for i in t.key_places)
    }


def test_places_and_labels_match_reading_every_word(spark):
    rng = random.Random(14)
    templates = [*PHRASES, *NOTICES]
    texts = [None, "", "!!", "the Kit licence", "CC-BY", "cc by cc by", "MIT License apache license", "GNU\nGeneral, Public license é", "mit license " * 3000]
    for _ in range(120):
        text = words(rng, 10)
        for template in rng.sample(templates, 2):
            notice = template.text.title().split()
            for _ in range(rng.randint(0, 6)):
                notice[rng.randrange(len(notice))] = "other"
            text += [*notice[rng.choice([0, 0, 2]) :], *words(rng, 4)]
        texts.append(", ".join(text))
    rows = {r.doc_id: r for r in scan_licences(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found, hits = slow_scan(text, templates)
        assert rows[i].n_words == len(found)
        assert rows[i].phrase_starts == sorted(s for k, s in hits if k < len(PHRASES))
        assert rows[i].phrase_labels == sorted({templates[k].label for k, _ in hits if k < len(PHRASES)})
        assert rows[i].labels == sorted({templates[k].label for k, _ in hits})
        assert rows[i].score == max((templates[k].share for k, _ in hits), default=0)
    assert {"bsd", "mpl"} <= {label for r in rows.values() for label in r.labels}
    assert scan_licences(documents(spark, texts).limit(0)).count() == 0
