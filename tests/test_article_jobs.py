"""Article jobs against plain Python over the same tables."""

import math
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

import brute
from entroset.plans import corpus, shared_views
from entroset.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"


def local(element):
    return element.tag.rsplit("}", 1)[-1]


def normal(text):
    return re.sub(f"[{SPACE}]+", " ", re.sub(f"[^a-zA-Z0-9{SPACE}]", "", text)).strip(" ").lower()


class Articles:
    """What the article jobs should find in a data folder."""

    def __init__(self, spark, data_dir):
        dump = {r["record_id"]: r for r in read_table(spark, data_dir, "wiki_dump").collect()}
        self.roots, self.malformed, docs = {}, [], []
        for record_id, r in dump.items():
            try:
                self.roots[record_id] = root = ET.fromstring(r["xml"])
            except ET.ParseError:
                self.malformed.append(record_id)
                continue
            for i, e in enumerate(e for e in root.iter() if local(e) == "text"):
                text = "".join(e.itertext())
                if text:
                    docs.append((r["dump_file"], r["byte_offset"], i + 1, record_id, text))
        self.dump, self.docs = dump, sorted(docs)
        lists = {}
        for r in read_table(spark, data_dir, "word_lists").collect():
            lists.setdefault(r["list_name"], set()).add(r["line"])
        self.dictionary, self.stop = lists["dictionary"], lists["stopwords"]
        self.tx = []
        for *_, text_no, record_id, text in self.docs:
            words = list(dict.fromkeys(w for w in self.kept(text)))
            if words:
                self.tx.append((record_id, text_no, words))
        self.vocabulary = list(dict.fromkeys(w for *_, words in self.tx for w in words))

    def kept(self, text):
        return [w for w in normal(text).split(" ") if w and w in self.dictionary and w not in self.stop]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def articles(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, Articles(spark, folder)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def same(frame, expected):
    assert rows(frame) == sorted(expected, key=repr)


def test_texts_and_broken_records(spark, articles):
    folder, a = articles
    same(corpus.extract_article_text(spark, folder), [(r, f, b, n, t) for f, b, n, r, t in a.docs])
    same(corpus.malformed_records(spark, folder),
         [(r, a.dump[r]["dump_file"], a.dump[r]["byte_offset"], a.dump[r]["page_id"]) for r in a.malformed])
    same(corpus.concat_corpora(spark, folder), [(i, f, r, n) for i, (f, _, n, r, _) in enumerate(a.docs)])


def test_words_of_articles(spark, articles):
    folder, a = articles
    same(corpus.normalize_text(spark, folder), [(r, n, normal(t)) for _, _, n, r, t in a.docs])
    same(corpus.article_word_count(spark, folder),
         Counter(w for *_, t in a.docs for w in re.split("[ \t\n\r\f]+", t) if w).items())
    same(corpus.remove_stopwords(spark, folder),
         [(r, n, i, w) for _, _, n, r, t in a.docs for i, w in enumerate(normal(t).split()) if w not in a.stop])


def test_cleaned_corpus(spark, articles):
    folder, a = articles
    same(corpus.clean_corpus(spark, folder), [(r, n, " ".join(w), len(w)) for r, n, w in a.tx])
    ranks = {w: i for i, w in enumerate(a.vocabulary)}
    same(corpus.encode_corpus_matrix(spark, folder), [
        (r, n, "".join("1" if w in held else "0" for w in a.vocabulary)) for r, n, held in ((r, n, set(w)) for r, n, w in a.tx)])
    found = corpus.clean_corpus_incremental(spark, folder).select("item", "rank")
    assert dict(map(tuple, found.collect())) == ranks


def test_cleaning_shuffles_no_words_of_a_document(spark, articles, monkeypatch):
    plans, freeze = [], corpus.freeze

    def noted(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return freeze(frame)
    monkeypatch.setattr(corpus, "freeze", noted)
    corpus.clean_corpus(spark, articles[0])
    [cleaned] = [p for p in plans if "collect_list" in p]
    assert not re.search(r"Exchange hashpartitioning\(record_id#\w+, dump_file", cleaned)


def test_new_words_follow_the_old_list(spark, articles):
    folder, a = articles
    lines = sorted((r["line_no"], r["line"]) for r in read_table(spark, folder, "feature_lines").collect()
                   if r["list_name"] == "article_features")
    old = list(dict.fromkeys(line for _, line in lines if line.strip(SPACE)))
    new = [w for w in a.vocabulary if w not in set(old)]
    same(corpus.extend_vocabulary(spark, folder), [(w, i, i >= len(old)) for i, w in enumerate(old + new)])


def test_mined_articles(spark, articles):
    folder, a = articles
    held = [set(w) for *_, w in a.tx]
    support = Counter(w for words in held for w in words)
    # The few words that most articles hold or lack evenly are enough for the search over all of them.
    near = sorted(a.vocabulary, key=lambda w: abs(support[w] - len(held) / 2))[:60]
    features = [w for w in a.vocabulary if w in set(near)]
    found = corpus.mine_greedy_articles(spark, folder).collect()
    expected = brute.greedy(held, features, 4)
    assert [r["item"] for r in found] == [w for w, _ in expected]
    assert [r["entropy"] for r in found] == pytest.approx([h for _, h in expected], abs=1e-9)
    splits = {}
    for record_id, _, words in a.tx:
        splits.setdefault(record_id % 4, []).append(set(words))
    (best,) = corpus.mine_two_phase_articles(spark, folder).collect()
    itemset, entropy = brute.two_phase(splits, features, 3)
    assert (best["itemset"], best["entropy"]) == (" ".join(itemset), pytest.approx(entropy, abs=1e-9))


def test_word_list_audit(spark, articles):
    folder, a = articles
    documents, occurrences = Counter(), Counter()
    for *_, text in a.docs:
        words = normal(text).split()
        occurrences.update(words)
        documents.update(set(words))
    lists = [({*map(normal, a.dictionary)}, {*map(normal, a.stop)}), (a.dictionary, a.stop)]
    same(corpus.word_list_audit(spark, folder), [
        (w, documents[w], n, w in a.dictionary and w not in a.stop, w in lists[0][0] and w not in lists[0][1])
        for w, n in occurrences.items()])


def test_current_revisions(spark, articles):
    folder, a = articles
    current = {}
    for record_id, root in a.roots.items():
        r = a.dump[record_id]
        page = next((e.text for e in root if local(e) == "id"), None)
        for place, e in enumerate(e for e in root.iter() if local(e) == "revision"):
            held = {local(x): "".join(x.itertext()) for x in reversed(e)}
            order = (held["timestamp"], int(held["id"]), r["dump_file"], r["byte_offset"], place)
            if page is not None and (page not in current or order > current[page][0]):
                current[page] = (order, record_id, held.get("text", ""))
    expected = []
    for page, (order, record_id, text) in current.items():
        words = list(dict.fromkeys(a.kept(text)))
        if words:
            expected.append((int(page), order[1], record_id, " ".join(words), len(words)))
    same(corpus.clean_latest_revisions(spark, folder), expected)


def information(documents, words):
    """Entropy of the label and the words' information about it over (words held, label) pairs."""
    def entropy(values):
        return -sum(n / len(documents) * math.log(n / len(documents)) for n in Counter(values).values())
    held = [(frozenset(w & set(words)), label) for w, label in documents]
    of_label = entropy(label for _, label in held)
    return of_label, entropy(w for w, _ in held) + of_label - entropy(held)


def test_words_that_tell_about_labels(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r["doc_id"]: set(normal(r["text"] or "").split()) for r in read_table(spark, folder, "documents").collect()}
    labels = read_table(spark, folder, "labels").collect()
    mined = [r["item"] for r in shared_views.mine_greedy_documents(spark, folder).collect()]
    for job, guided in ((shared_views.mined_words_label_information, False), (shared_views.mine_label_words, True)):
        found = {}
        for r in sorted(job(spark, folder).collect()):
            found.setdefault(r["label"], []).append(r)
        assert set(found) == {"quality", "toxic"}
        for label, steps in found.items():
            documents = [(texts[r["doc_id"]], r[label]) for r in labels if r[label] is not None and r["doc_id"] in texts]
            words = [r["item"] for r in steps]
            assert guided or words == mined
            for i, r in enumerate(steps):
                assert (r["n_docs"], r["step"]) == (len(documents), i + 1)
                assert (r["label_entropy"], r["information"]) == pytest.approx(information(documents, words[:i + 1]), abs=2e-9)
            if guided:  # the first word beats all others, and of equals the first in order
                common = {w for held, _ in documents for w in held}
                scores = {w: round(information(documents, [w])[1], 9) for w in sorted(common, key=lambda w: -sum(
                    w in held for held, _ in documents))[:300]}
                assert all((-steps[0]["information"], words[0]) <= (-s, w) for w, s in scores.items())
