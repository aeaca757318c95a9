"""Removal of repeated passages against a plain restatement; all texts are made up for the test."""

import random
import re

from shopsignals.llm import passages


def kept(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in passages.drop_repeated_passages(docs).orderBy("doc_id").collect()]


def test_a_unique_short_sentence_inside_a_copy_stays(spark):
    say = [f"Sentence {k} tells what part{k} of the story is about. " for k in range(6)]
    first, second = "".join([*say[:3], "Aye. ", *say[3:]]), "".join([*say[:3], "Never paid. ", *say[3:]])
    assert kept(spark, [first, second, first]) == [first, "Never paid. ", ""]


def test_a_repeated_paragraph_without_spaces_goes(spark):
    shared = "春天的早晨，老人沿着河边慢慢地走。他看见孩子们在桥上放风筝！风很大，风筝飞得很高。"
    other = "夏天来了，城里的人都去海边游泳。"
    assert kept(spark, [shared + other, "题目。\n" + shared]) == [shared + other, "题目。\n"]


def test_cuts_equal_a_restatement_in_plain_lists(spark):
    rng = random.Random(8)
    stock = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([1, 2, 4, 7, 9]))) + ". " for _ in range(40)]
    texts = []
    for _ in range(120):
        at = rng.randrange(30)
        texts.append("".join([rng.choice(stock) for _ in range(rng.randrange(4))] + stock[at:at + rng.randrange(10)]
                             + [f"own{rng.random()} words of this text. "] * rng.randrange(2)))
    seen, want = set(), []
    for text in texts:
        parts = re.findall(r".*?\. ", text)
        flags, keys, before = [], set(), None
        for part in parts:
            before = part if len(part.split()) >= 3 else (before, part)
            flags.append(before in seen | keys)
            keys.add(before)
        seen |= keys
        out, run = [], []
        for part, again in [*zip(parts, flags), ("the end of it", False)]:
            long = len(part.split()) >= 3
            if long and not again or not run and not (long and again):
                copied = sum(len(p.split()) for p, a in run if a) >= 25
                out += [p for p, a in run if not (a and copied)] + [part]
                run = []
            else:
                run.append((part, again))
        want.append("".join(out[:-1]))
    assert want != texts
    assert kept(spark, texts) == want
