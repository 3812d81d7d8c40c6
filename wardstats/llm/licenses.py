"""Licence notices and identifier tags in texts.

One Aho-Corasick pass over a text's words finds the phrases that name a
licence and the tags that hold a licence expression. Expressions such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Apache-2.0`` are put
in postfix order by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardstats.llm.corpus import read_documents, slices, text_or_empty

#: Phrases that name a licence on their own, with the label they stand for.
NAMED = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further notices that the scan knows.
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "creative commons attribution": "cc-by", "public domain": "public-domain", "all rights reserved": "proprietary",
}
#: Words before a notice that make it a grant rather than a mention.
GRANTS = ("licensed under", "released under", "distributed under", "under the terms of")
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
#: Identifier prefixes and their labels.
FAMILIES = {"gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "cc-by": "cc-by", "cc0": "public-domain", "bsd": "bsd", "mpl": "mpl", "epl": "epl"}
PERMISSIVE = {"apache", "mit", "cc-by", "public-domain", "bsd"}
#: How sure a tag, a grant and a bare mention make the scan.
TAGGED, GRANTED, MENTIONED = 0.95, 0.9, 0.6

#: Bytes outside words become spaces; A-Z become a-z; all of UTF-8's other bytes stay.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
SYMBOL = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")


def label_of(identifier: str) -> str:
    name = identifier.lower()
    fits = [p for p in FAMILIES if name == p or name.startswith((f"{p}-", f"{p}+"))]
    return FAMILIES[max(fits, key=len)] if fits else name


def to_postfix(expression: str) -> list[str]:
    """An expression's operands and operators in postfix order; [] if it is malformed."""
    output, stack, operand_next = [], [], True
    for symbol in SYMBOL.findall(expression):
        operator = symbol.lower()
        if (operator in PRECEDENCE or symbol == ")") == operand_next:
            if operand_next:
                return []
            break  # other text follows the expression
        if symbol == "(":
            stack.append(symbol)
        elif symbol == ")":
            while stack and stack[-1] != "(":
                output.append(stack.pop())
            if not stack:
                break
            stack.pop()
        elif operator in PRECEDENCE:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[operator]:
                output.append(stack.pop())
            stack.append(operator)
            operand_next = True
        else:
            output.append(symbol)
            operand_next = False
    return [] if operand_next or "(" in stack else output + stack[::-1]


def evaluate(expression: str) -> tuple[set[str], bool | None]:
    """Labels in an expression, and whether it lets one use the text under permissive licences alone."""
    stack: list[tuple[set[str], bool]] = []
    for symbol in to_postfix(expression):
        if symbol not in PRECEDENCE:
            label = label_of(symbol)
            stack.append(({label}, label in PERMISSIVE))
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "with":  # the right side is an exception, not a licence
            stack.append(left)
        else:
            stack.append((left[0] | right[0], left[1] or right[1] if symbol == "or" else left[1] and right[1]))
    return stack[0] if stack else (set(), None)


@lru_cache(maxsize=1)
def phrase_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for kind, phrases in (("named", NAMED), ("notice", NOTICES), ("grant", dict.fromkeys(GRANTS)), ("tag", {TAG_WORDS: None})):
        for phrase, label in phrases.items():
            finder.add_word(f" {phrase} ", (kind, label, len(phrase.split())))
    finder.make_automaton()
    return finder


def scan_text(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score, permissive."""
    words = text.encode().translate(WORD_BYTES).split()
    # Phrases are ASCII, so the bytes can be read as characters one by one.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, granted_to, sure, tagged = [], set(), set(), None, 0.0, False
    counted, after = 0, 0
    for end, (kind, label, length) in phrase_finder().iter(line):
        # Words up to the phrase's end, counted on from the phrase before.
        counted, after = counted + line.count(" ", after, end), end
        start = counted - length
        if kind == "grant":
            granted_to = counted
        elif kind == "tag":
            tagged = True
        else:
            if kind == "named":
                places.append(start)
                base.add(label)
            labels.add(label)
            # A grant may have up to two words, as in "the GNU", before the notice.
            granted = granted_to is not None and start - granted_to <= 2
            sure = max(sure, GRANTED if granted else MENTIONED)
    # All tags hold for the text, so all well-formed ones must be permissive.
    expressions = [e for e in map(evaluate, TAG.findall(text)) if e[0]] if tagged else []
    labels = labels.union(*(found for found, _ in expressions))
    sure = max(sure, TAGGED if expressions else 0.0)
    permissive = all(free for _, free in expressions) if expressions else None
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), sure, permissive


COLUMNS = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every text.

    Takes doc_id and text; returns the number of words, the number of places
    that name a licence and the first and last of them, the labels those give,
    all labels found, how sure the scan is that the text is licensed, and what
    the tags' expressions together say about permissive use (NULL without a
    well-formed one). A NULL text is empty; rows with a NULL or repeated doc_id stay.
    """
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def scan(batches):
        for batch in slices(batches):
            found = zip(*map(scan_text, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(x), kind) for x, kind in zip(found, kinds))], names)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(scan, COLUMNS)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of the documents table."""
    return scan_licenses(read_documents(spark, root))
