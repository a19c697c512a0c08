"""Find personal data in texts: mail and network addresses, card and phone numbers.

Strict patterns find what is written by the book.  Much is not: a phone number
without its country code, a card number with a digit mistyped, an address
written with "(at)".  So generators propose everything that might be such a
thing, overlaps included, and boosted trees judge each proposal by its format
and by the text around it.  Those that reach a threshold, set for each kind on
held-out examples, are added to the strict ones.
"""

from __future__ import annotations

import random
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrow import map_portions
from cohortkit.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile(r"[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# No match can start inside a run of digits unless one starts where the run does.
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What the generators propose: numbers with more kinds of separators or none, addresses with other letters or "at".
AT = re.compile(r"@|[\[({] ?at ?[\])}]", re.I)
ANY_LOCAL = re.compile(r"[\w.%+-]{1,64} ?\Z")
ANY_DOMAIN = re.compile(r" ?[\w-]{1,63}(?:(?:\.| ?[\[({] ?dot ?[\])}] ?)[\w-]{1,63})+", re.I)
COLONS = re.compile(r"(?<![\w:.])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])", re.I)
LOOSE_NUMBER = re.compile(r"(?<![\w.])[(+]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![\w])")
SOLID_NUMBER = re.compile(r"(?<![0-9])[0-9]{7,19}(?![0-9])")

AROUND = 40  # characters before a proposal that are looked at
# Words that tell what a number or an address is, in the languages of the corpus.
HINTS = {
    "phone": "phone tel telefon telephone teléfono téléphone call mobile handy móvil fax whatsapp appelez llame anrufen",
    "card": "card visa mastercard amex credit debit karte kreditkarte tarjeta carte cvv expiry",
    "ip": "ip host server address adresse dirección ping",
    "email": "mail email contact kontakt contacto write schreiben escriba écrivez",
    "other": "order invoice isbn version no nr id tracking total page date time bestellung rechnung pedido commande factura",
}
HINT_WORDS = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """What is written by the book: of each kind the leftmost matches, in order."""
    found = []
    reached = 0
    at = text.find("@")
    while at >= 0:
        local = at
        while local > reached and text[local - 1] in LOCAL:
            local -= 1
        domain = DOMAIN.match(text, at + 1) if local < at else None
        if domain:
            found.append(Span(local, 0, domain.end()))
            reached = domain.end()
        at = text.find("@", max(at + 1, reached))
    if not DIGIT.search(text):
        return found
    found += [Span(m.start(), 1, m.end()) for m in FOUR_NUMBERS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    found += [Span(m.start(), 3, m.end()) for m in PLUS_NUMBER.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """All that might be personal data; proposals may overlap, and most are wrong."""
    found = set()
    for m in AT.finditer(text) if "@" in text or any(b in text for b in "[({") else ():
        local = ANY_LOCAL.search(text, max(0, m.start() - 65), m.start())
        domain = ANY_DOMAIN.match(text, m.end())
        if local and domain:
            found.add(Span(local.start(), 0, domain.end()))
    if text.count(":") > 1:
        found |= {Span(m.start(), 1, m.end()) for m in COLONS.finditer(text)}
    if not DIGIT.search(text):
        return sorted(found)
    found |= {Span(m.start(), 1, m.end()) for m in FOUR_NUMBERS.finditer(text)}
    for pattern in (LOOSE_NUMBER, SOLID_NUMBER):
        for m in pattern.finditer(text):
            found |= {Span(m.start(), 2, m.end()), Span(m.start(), 3, m.end())}
    return sorted(found)


def features(text: str, span: Span) -> list[int]:
    """Format and context of a proposal, as whole numbers."""
    inside = text[span.start:span.end]
    digits = digits_of(inside)
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    before = text[max(0, span.start - AROUND):span.start]
    hints = [0] * len(HINTS)  # the nearer, the greater
    for i, word in enumerate(WORD.findall(before.lower()), 1):
        if word in HINT_WORDS:
            hints[HINT_WORDS[word]] = i
    return [span.kind, len(inside), len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
            *[inside.count(c) for c in " -./:()+"], int(bool(digits) and luhn(digits)), int(digits[:2] or 0),
            sum(c.isalpha() for c in inside), int(inside[-1:].isalpha()), int(before[-1:].isalnum()), int(before[-1:] in tuple("$€£#+-/=")),
            int(text[span.end:span.end + 1] in tuple("%€$-/=+")), *hints]


def made_up_example(rng: random.Random) -> tuple[str, Span, bool]:
    """A text with one proposal, and whether it is personal data.  All numbers and names are random."""
    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word(n: int = 0) -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuwz", k=n or rng.randint(2, 9)))

    def card() -> str:
        first = rng.choice("3456") + digits(14)
        number = next(first + d for d in "0123456789" if luhn(first + d))
        if rng.random() < 0.5:  # a digit was mistyped, or the number is of another scheme
            number = digits(16)
        return rng.choice((number, " ".join(number[i:i + 4] for i in range(0, 16, 4)), "-".join(number[i:i + 4] for i in range(0, 16, 4))))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b}{c}", f"0{digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}",
                           f"+{digits(2)} {a} {b}{c}", f"+1 ({a}) {b}-{c}"))

    def mail() -> str:
        name, site, end = rng.choice((word(), f"{word()}.{word()}", f"{word()}ü{word()}")), word(), rng.choice(("com", "org", "net", "de"))
        return rng.choice((f"{name}@{site}.{end}", f"{name} (at) {site}.{end}", f"{name}[at]{site}[dot]{end}", f"{name} (at) {site} (dot) {end}"))

    year = f"{rng.choice(('19', '20'))}{digits(2)}"
    personal = {"email": mail, "card": card, "phone": phone,
                "ip": lambda: rng.choice((".".join(str(rng.randint(0, 255)) for _ in range(4)),
                                          ":".join(f"{rng.getrandbits(16):x}" for _ in range(8)), f"2001:db8::{rng.getrandbits(16):x}"))}
    others = [lambda: f"{year}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}.{digits(2)}.{year}", lambda: f"{year}{digits(4)}",
              lambda: f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", lambda: f"978{digits(10)}", lambda: f"1{digits(9)}", lambda: f"1{digits(12)}",
              lambda: digits(rng.choice((7, 8, 9, 11, 12, 14, 18, 19))), lambda: f"{year} {year}", lambda: f"{digits(2)}:{digits(2)}:{digits(2)}",
              lambda: f"{digits(1)}.{digits(1)}.{digits(3)}.{digits(5)}", lambda: f"{digits(3)} {digits(3)} {digits(3)}", lambda: f"{year}/{digits(2)} {digits(3)}",
              lambda: " ".join(digits(rng.randint(1, 2)) for _ in range(7)), lambda: f"{word()}@{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"{digits(4)}-{digits(4)}"]
    real = rng.random() < 0.5
    kind = rng.choice(KINDS)
    value = personal[kind]() if real else rng.choice(others)()
    hinted = rng.random() < 0.4
    hint = rng.choice(HINTS[kind if real else "other"].split()) + rng.choice((" ", ": ", " is ")) if hinted else ""
    start = f"{word()} {word()} {hint}"
    text = f"{start}{value}{rng.choice((' ', '. ', ', ', '!! '))}{word()}"
    at = [s for s in proposals(text) if s.start < len(start) + len(value) and s.end > len(start)]
    span = rng.choice(at) if at else Span(len(start), KINDS.index(kind), len(start) + len(value))
    return text, span, real and (span.start, span.end, KINDS[span.kind]) == (len(start), len(start) + len(value), kind)


class Judge(NamedTuple):
    trees: BoostedTrees
    least: np.ndarray  # log-odds that a proposal of each kind needs

    def chosen(self, text: str, taken: list[Span]) -> list[Span]:
        """The best proposals that overlap neither each other nor those ``taken``, which stay."""
        spans = proposals(text)
        busy = sorted((s.start, s.end) for s in taken)
        starts, ends = (np.array([b[i] for b in busy], np.int64) for i in (0, 1))
        reach = np.maximum.accumulate(ends) if len(ends) else ends
        free = [s for s in spans if not (i := int(np.searchsorted(starts, s.end))) or reach[i - 1] <= s.start]
        if not free:
            return []
        odds = self.trees.log_odds(np.array([features(text, s) for s in free], np.int64))
        good = sorted((-o, s) for o, s in zip(odds.tolist(), free) if o >= self.least[s.kind])
        found: list[Span] = []
        # Proposals are short, so only near ones can overlap.
        cells: dict[int, list[Span]] = {}
        for _, s in good:
            near = [t for c in range(s.start // 256 - 1, s.end // 256 + 2) for t in cells.get(c, ())]
            if all(t.end <= s.start or t.start >= s.end for t in near):
                found.append(s)
                for c in {s.start // 256, (s.end - 1) // 256}:
                    cells.setdefault(c, []).append(s)
        return found


@cache
def trained_judge(examples: int = 12_000, precision: float = 0.99, seed: int = 7) -> Judge:
    """Trees fitted on two thirds of made-up examples, with thresholds from the others.

    A threshold is the lowest at which a share ``precision`` of the held-out
    proposals above it is personal data, and never so low that a proposal is
    more likely wrong than right.
    """
    rng = random.Random(seed)
    made = [made_up_example(rng) for _ in range(examples)]
    rows = np.array([features(text, span) for text, span, _ in made], np.int64)
    yes = np.array([real for _, _, real in made], float)
    fitted = np.arange(examples) % 3 > 0
    trees = BoostedTrees(rows[fitted], yes[fitted])
    odds, told, kind = trees.log_odds(rows[~fitted]), yes[~fitted], rows[~fitted, 0]
    least = []
    for k in range(len(KINDS)):
        order = np.argsort(-odds[kind == k], kind="stable")
        share = np.cumsum(told[kind == k][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(share >= precision)
        least.append(max(0.0, odds[kind == k][order][enough[-1]]) if len(enough) else np.inf)
    return Judge(trees, np.array(least))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(docs: DataFrame, examples: int = 12_000, precision: float = 0.99,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base, spans) for every document.

    ``base`` lists the spans that strict patterns find, as
    ``kind:start:end`` in characters, joined by commas; the counts are theirs.
    ``spans`` has these and what the trees add.  The trees are trained where
    the job starts, on ``examples`` made-up texts, and need a ``precision`` on
    held-out ones.

    Null and empty texts have no spans.  Repeated rows are searched each,
    rows without a key too; other columns are ignored, and an empty table
    gives an empty result.
    """
    judge = trained_judge(examples, precision)
    counts = [f"n_{k}" for k in KINDS]

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            rows = []
            for t in batch.column("text").to_pylist():
                strict = strict_spans(t or "")
                kinds = [s.kind for s in strict]
                rows.append((*map(kinds.count, range(len(KINDS))), joined(strict), joined(strict + judge.chosen(t or "", strict))))
            return {"key": batch.column("key")} | dict(zip([*counts, "base", "spans"], map(list, zip(*rows))))
        return work

    kind = dict(docs.dtypes)[key]
    return map_portions(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                        f"key {kind}, " + ", ".join(f"{c} long" for c in counts) + ", base string, spans string", start
                        ).withColumnRenamed("key", key)
