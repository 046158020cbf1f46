"""Finding and removing secrets in texts, with DataFrame expressions only.

Three patterns name secrets by their form: assignments to a telling name, access
keys and long hexadecimal strings. Beside them, long tokens are scanned with a
sliding window: where the Shannon entropy of a window reaches the limit of the token's
character class, the token is taken for a secret, unless an allow-list says otherwise.
Tokens without digits are a class of their own: compound words come close to random
letters in entropy, so those built like words pass. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import let, texts_of

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# (kind, pattern, group whose length counts, least length)
PATTERNS = (("assign", ASSIGN, 1, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]{16,}+", 0, 16))
KINDS = (*(p[0] for p in PATTERNS), "entropy")

TOKEN_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
HEX_CHARS = "0123456789abcdef"

# What words and names joined by signs or capitals don't have: a short part that is no
# common word, or many consonants in a row.
SHORT_WORDS = "Am|An|As|At|Be|By|Db|Do|Go|He|Id|If|In|Io|Is|It|Js|Mc|Me|My|No|Of|Ok|On|Or|So|To|Ui|Up|Us|We"
UNLIKE_WORDS = (rf"(?!{SHORT_WORDS})[A-Z][a-z](?![a-z])"
                r"|(?>sch|[b-df-hj-np-tv-xz]){6}|[B-DF-HJ-NP-TV-XZ]{6}(?![a-z])")

SPAN = "struct<start:int,kind:int,end:int>"


@dataclass(frozen=True)
class Entropy:
    """Window length, entropy limits in bits per class, and tokens to let pass."""

    window: int = 20
    hex_bits: float = 3.0
    text_bits: float = 3.9
    letter_bits: float = 3.3  # without digits
    allowed: tuple[str, ...] = (
        r"^[0-9+/_=-]+$",  # numbers, dates, rules
        r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs name things, they don't open them
        r"(?i)example|sample|dummy|placeholder|abcdefgh|01234567",
    )


def _located(text: Column, pattern: str, group: int) -> Column:
    """Every match: start, end, length of ``group`` and the matched string.

    Cutting the text at the matches gives the gaps between them; the running
    length of gaps and matches is where each match begins.
    """
    found = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    row = "struct<start:int,end:int,part:int,token:string>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        return let(F.struct(start.alias("start"), (start + F.char_length(x["all"])).alias("end"),
                            F.char_length(x["part"]).alias("part"), x["all"].alias("token")).cast(row),
                   lambda m: F.struct(m["end"].alias("at"),
                                      F.concat(state["out"], F.array(m)).alias("out")))

    spans = F.aggregate(
        F.filter(found, lambda x: x["all"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{row}>").alias("out")),
        step, lambda s: s["out"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{row}>"))


def _named_spans(text: Column, kind: int) -> Column:
    """Spans of one pattern whose measured part is long enough."""
    _, pattern, group, least = PATTERNS[kind]
    return F.transform(
        F.filter(_located(text, pattern, group), lambda m: m["part"] >= least),
        lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")).cast(SPAN))


def window_entropy(token: Column, alphabet: str, window: int) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters of ``token``.

    With c the count of each character, the entropy is log2(w) - sum(c log2 c) / w.
    Moving on by one character changes two counts, and the sum by their terms.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        enters = F.instr(F.lit(alphabet), F.substring(token, i, F.lit(1))) - 1
        leaves = F.when(i > window, F.instr(F.lit(alphabet), F.substring(token, i - window, F.lit(1))) - 1).otherwise(-1)

        def moved(x: Column) -> Column:
            counts = F.transform(state["counts"], lambda c, j: (
                c + (j == x["in"]).cast("int") - (j == x["out"]).cast("int")))
            one_in, one_out = F.get(state["counts"], x["in"]), F.get(state["counts"], x["out"])
            change = F.when(x["in"] == x["out"], F.lit(0.0)).otherwise(
                term(one_in + 1) - term(one_in)
                + F.when(x["out"] >= 0, term(one_out - 1) - term(one_out)).otherwise(F.lit(0.0)))
            return let(state["sum"] + change, lambda s: F.struct(
                counts.alias("counts"), s.alias("sum"),
                F.when(i >= window, F.least(state["least"], s)).otherwise(state["least"]).alias("least")))

        return let(F.struct(enters.alias("in"), leaves.alias("out")), moved)

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(token)), start, step,
                       lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _random_looking(token: Column, rule: Entropy) -> Column:
    digits = token.rlike("[0-9]")
    allowed = ~digits & ~token.rlike(UNLIKE_WORDS)
    for pattern in rule.allowed:
        allowed = allowed | token.rlike(pattern)
    return ~allowed & F.when(
        token.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        window_entropy(F.lower(token), HEX_CHARS, rule.window) >= rule.hex_bits,
    ).otherwise(window_entropy(token, TOKEN_CHARS, rule.window)
                >= F.when(digits, rule.text_bits).otherwise(rule.letter_bits))


def _covered(match: Column, spans: Column) -> Column:
    """Whether ``spans``, in order of their starts, leave no character of ``match`` free."""
    return F.aggregate(spans, match["start"], lambda at, s: (
        F.when(s["start"] <= at, F.greatest(at, s["end"])).otherwise(at))) >= match["end"]


def secrets_in(text: Column, rule: Entropy = Entropy()) -> Column:
    """Every secret's span as (start, kind, end), in order; null texts have none.

    ``kind`` is a position in ``KINDS``. Matches of one pattern don't overlap;
    those of different patterns may. A random-looking token is left out only where
    pattern spans cover all of it; otherwise its whole span stands beside theirs.
    """
    text = F.coalesce(text, F.lit(""))
    token = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{rule.window},}}+"

    def with_entropy(named: Column) -> Column:
        high = F.filter(_located(text, token, 0), lambda m: (
            ~_covered(m, named) & _random_looking(m["token"], rule)))
        return F.sort_array(F.concat(named, F.transform(high, lambda m: F.struct(
            m["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), m["end"].alias("end")).cast(SPAN))))

    return let(F.sort_array(F.concat(*(_named_spans(text, kind) for kind in range(len(PATTERNS))))), with_entropy)


def find_secrets(docs: DataFrame, rule: Entropy = Entropy()) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans of each whole text.

    One row for each row of ``docs``; columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    return texts_of(docs).select("doc_id", secrets_in(F.col("text"), rule).alias("secrets"))


def redact_secrets(docs: DataFrame, rule: Entropy = Entropy()) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; null texts stay null."""
    return docs.withColumn("text", let(secrets_in(F.col("text"), rule), lambda s: redacted(F.col("text"), s)))


def count_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        piece = F.when(s["start"] >= state["at"], F.concat(
            F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.array(piece)).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))))
