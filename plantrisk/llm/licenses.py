"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases and the tag that announces a licence expression, over the
text's words: a phrase matches where its words stand one after another, whatever separates them. The
expression after a tag, such as ``(MIT OR Apache-2.0) AND CC-BY-4.0``, is put in postfix order by a
shunting-yard parser and evaluated to the licences that a user must accept at least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantrisk.llm.text import LOWER, flat, runs, slices

# The phrases whose places are counted.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, each with its label and how sure it makes one of a licence (0 to 1).
NOTICES = {
    "permission is hereby granted free of charge": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "bsd license": ("bsd", 0.8),
    "mozilla public license": ("mpl", 0.8),
    "eclipse public license": ("epl", 0.8),
    "lesser general public license": ("lgpl", 0.8),
    "affero general public license": ("agpl", 0.8),
    "creative commons attribution": ("cc-by", 0.8),
    "licensed under cc by nc": ("cc-by-nc", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc by 4 0": ("cc-by", 0.9),
    "all rights reserved": ("proprietary", 0.5),
}
BASE_CONFIDENCE, TAG_CONFIDENCE = 0.8, 1.0
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.IGNORECASE)

WORD = np.ones(256, bool)
WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
JOINED = np.where(WORD, np.arange(256), 0x20).astype(np.uint8)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str]:
    """Postfix order of a licence expression by the shunting-yard method. Reading stops where the text
    no longer continues an expression; unclosed brackets close at the end."""
    out: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", text.lower()):
        if operand_next and token == "(":
            stack.append(token)
        elif operand_next and token not in PRECEDENCE and token != ")":
            out.append(token)
            operand_next = False
        elif not operand_next and token == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                out.append(top)
        elif not operand_next and token in PRECEDENCE:
            while stack and PRECEDENCE.get(stack[-1], 0) >= PRECEDENCE[token]:
                out.append(stack.pop())
            stack.append(token)
            operand_next = True
        else:
            break
    if operand_next and stack and stack[-1] != "(":
        stack.pop()  # an operator without its second operand
    return out + [x for x in reversed(stack) if x != "("]


def evaluate_expression(postfix: list[str]) -> set[str]:
    """The licences to accept: both sides of ``and``, the side with fewer of ``or`` (the first of equals),
    and the licence together with its exception for ``with``."""
    stack: list[tuple[str, ...]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((token,))
        elif len(stack) > 1:
            b, a = stack.pop(), stack.pop()
            joined = (*a, *(x for x in b if x not in a))
            stack.append(joined if token == "and" else (f"{' '.join(a)} with {' '.join(b)}",) if token == "with" else min(a, b, key=len))
    return set(stack[-1]) if stack else set()


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG_WORDS}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: bytes, words: bytes) -> tuple[list[dict], float]:
    """(matches, score) of a text, given also with spaces for everything between its words."""
    line = f" {b' '.join(words.split()).decode()} "
    matches, score, at, passed = [], 0.0, 0, 0  # spaces passed before a place
    for last, phrase in _automaton().iter(line):
        start = last - len(phrase)  # close to the last one, though perhaps before it
        at += line.count(" ", passed, start) - line.count(" ", start, passed)
        passed = start
        if phrase == TAG_WORDS:
            continue
        label, sure = NOTICES.get(phrase) or (BASE_PHRASES[phrase], BASE_CONFIDENCE)
        matches.append({"phrase": phrase, "label": label, "word": at - 1})
        score = 1 - (1 - score) * (1 - sure)
    if f" {TAG_WORDS} " in line:
        for tag in TAG.finditer(text.decode()):
            for label in sorted(evaluate_expression(parse_expression(tag[1]))):
                matches.append({"phrase": "tag", "label": label, "word": None})
                score = TAG_CONFIDENCE
    return matches, score


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``matches`` (phrase, label, and the number of its first word from 0; phrase
    ``tag`` and no word for licences named by an identifier tag) and ``score``, how sure the text states a
    licence. Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case. A
    null or empty text has no words."""
    kind = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(batch["text"])
            lower = LOWER[data]
            _, _, text = runs(WORD[lower], offsets)
            raw, words = data.tobytes(), JOINED[lower].tobytes()
            found = [_scan(raw[a:b], words[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.bincount(text, minlength=batch.num_rows)), pa.array([m for m, _ in found], kind),
                 pa.array([s for _, s in found], pa.float64())], ["id", "n_words", "matches", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"""id {rows.schema['id'].dataType.simpleString()}, n_words bigint,
                 matches array<struct<phrase: string, label: string, word: bigint>>, score double"""
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_col)
