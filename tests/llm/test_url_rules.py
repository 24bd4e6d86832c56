"""URL rules against a plain version that tries every combination of tokens."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from staylytics.llm import url_rules

RULES = {"org/": "allow", "bad.org/": "block", "bad.org/ok": "allow"}


def plain_tokens(url):
    if url is None:
        return frozenset()
    host, rest = re.match(r"[^/?#]*", url.split("://", 1)[1] if "://" in url else "")[0], url
    if "://" in url:
        rest = url.split("://", 1)[1][len(host):]
    else:
        rest = url[2:]
    labels = host.lower().split(".")
    ends = {"host:" + ".".join(labels[k:]) for k in range(len(labels))}
    return frozenset((ends | {"word:" + w for w in re.split(r"[^\w]+", re.sub("[0-9]+", "0", rest))}) - {"host:", "word:"})


def plain_verdicts(rows):
    """Verdict of every row: by its written rule, else by the best of all combinations of its tokens, else the most common."""
    labels = [(plain_tokens(url), RULES[rule]) for url, rule in rows if rule]
    held, agreed = Counter(), Counter()
    for tokens, verdict in labels:
        for n in range(1, len(tokens) + 1):
            for some in itertools.combinations(sorted(tokens), n):
                held[some] += 1
                agreed[some, verdict] += 1
    rules = [(n / held[some], n / len(labels), verdict, set(some)) for (some, verdict), n in agreed.items()
             if n >= url_rules.MIN_SUPPORT * len(labels) and n / held[some] >= url_rules.MIN_CONFIDENCE]
    common = min(Counter(v for _, v in labels).items(), key=lambda x: (-x[1], x[0]))[0]
    best = {t: max((r[:3] for r in rules if r[3] <= t), default=(0, 0, common))[2] for t in {plain_tokens(url) for url, _ in rows}}
    return [RULES[rule] if rule else best[plain_tokens(url)] for url, rule in rows]


def test_verdicts_equal_trying_every_combination(spark):
    r = random.Random(5)
    words = ["news", "shop", "ad", "item", "view"]
    urls = [f"http://{r.choice(['bad.org', 'm.bad.org', 'a.org', 'b.org', 'q.net', 'bad.net'])}/{'/'.join(r.sample(words, r.randint(0, 3)))}" for _ in range(400)]
    # "cart" and "pay" always occur together among the labelled URLs, but not elsewhere
    urls += ["http://bad.org/cart/pay"] * 20 + ["http://q.net/cart", "http://q.net/pay/cart", "http://q.net/pay", None, "", "http://", "http://z.net/" + "x" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    got = {row.page_id: row for row in url_rules.judged(pages, RULES).collect()}
    assert len(got) == len(urls)
    assert [got[k].verdict for k in range(len(urls))] == plain_verdicts([(url, got[k].rule) for k, url in enumerate(urls)])


def test_a_template_of_many_words_is_one_token(spark):
    template = "/".join("".join(random.Random(k).choices("abcdefgh", k=8)) for k in range(30))
    urls = [f"http://bad.org/{template}"] * 20 + ["http://a.org/fine"] * 980 + [f"http://q.net/{template}", "http://q.net/fine"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {row.page_id: row.verdict for row in url_rules.judged(pages, RULES).collect()}
    assert got[1000] == "block" and got[1001] == "allow"
