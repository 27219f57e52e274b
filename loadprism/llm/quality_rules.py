"""Line-first cleaning: drop bad lines, then documents that lost too much text.

Each line is judged by punctuation, navigation and boilerplate rules; lines that a
fixed width has torn out of one paragraph are judged together.  Failing lines are
removed; a document is rejected when less than ``MIN_KEPT_SHARE`` of
its characters survive, or when it fails the base rules on length and
repetition.  Everything is a column expression: one pass, no shuffle.

Null and empty texts have no words and are rejected.  Repeated rows are judged
separately and equally.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_KEPT_SHARE = 0.5

WORD_GAP = r"[\\x20\\x09-\\x0D]+"
#: Sentence ends of scripts that have marks of their own; no white space need follow.
SCRIPT_ENDS = (
    r"\u0589\u05C3\u061B\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0DF4"
    r"\u0F0D-\u0F12\u104A\u104B\u1362\u1364-\u1368\u166E\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945"
    r"\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u2CF9-\u2CFB"
    r"\u2E2E\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F"
    r"\uAAF0\uAAF1\uABEB\uFF01\uFF0E\uFF1A\uFF1B\uFF1F\uFF61\x{11047}\x{11048}\x{110BE}-\x{110C1}"
    r"\x{11141}-\x{11143}\x{1E95E}\x{1E95F}"
)
CLOSING = r"[\"'”’»)\]」』]*"
SENTENCE_END = rf"[.!?…:;]{CLOSING}(\s|$)"
SCRIPT_END = f"[{SCRIPT_ENDS}]"
ENDS_SENTENCE = rf"[.!?…:;{SCRIPT_ENDS}]{CLOSING}$"
#: Scripts that are written without sentence ends.
NOT_UNMARKED = r"[^\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Viet}]+"
#: A line break before a blank line.
BLOCK_BREAK = r"\n(?=[^\S\n]*(?:\n|\z))"
#: Text wrapped at a fixed width has lines of about these lengths.
MIN_WIDTH, MAX_WIDTH = 30, 200
#: A wrapped line and the word after it fill at least this share of the widest line.
FILLED_SHARE = 0.75
#: What could have moved up a line: a word, or one character where words are not spaced.
FIRST_WORD = r"^\s*([\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|\S+)"
#: Menus and breadcrumbs: three separators or more in a line, one in this many characters.
SEPARATOR_RUN = r"([|>»•·][^|>»•·]*){3}"
CHARS_PER_SEPARATOR = 30
#: Shouting and decoration: at most one such mark in this many characters.
CHARS_PER_MARK = 10
BOILERPLATE = (
    "accept (all )?cookies|use[sd]? cookies|enable javascript|privacy policy|terms of (use|service)|"
    "all rights reserved|lorem ipsum|subscribe to our|sign up for|skip to (main )?content|back to top|"
    "share (this|on)|click here|log ?in to|add to cart"
)
#: A boilerplate phrase condemns a line of at most this many characters, not a paragraph.
BOILERPLATE_CHARS = 200

# `transform(array(x), v -> f(v))[0]` binds x once, so that no lambda evaluates it again.
_REPEATED_WORDS = """
transform(array(transform(slice({w}, 1, greatest(size({w}) - 2, 0)),
                          (a, i) -> xxhash64(a, get({w}, i + 1), get({w}, i + 2)))), t ->
  if(size(array_distinct(t)) = size(t), 0L,
     transform(array(sort_array(transform(t, (h, i) -> named_struct('h', h, 'i', i)))), s ->
       aggregate(
         array_sort(transform(
           filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h), x -> x.i)),
         named_struct('n', 0L, 'e', 0),
         (acc, i) -> named_struct('n', acc.n + i + 3 - greatest(i, acc.e), 'e', i + 3),
         acc -> acc.n))[0]))[0]
"""


def _base_counts(text: str) -> str:
    """SQL struct of the document's word, symbol and repetition counts.

    Windows of three words are compared by 64-bit hash.
    """
    words = f"array_remove(split({text}, '{WORD_GAP}'), '')"
    lines = f"filter(split({text}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    return f"""named_struct(
      'words', transform(array({words}), w -> named_struct(
          'n_words', cast(size(w) as long),
          'word_chars', cast(length(array_join(w, '')) as long),
          'n_repeat_words', {_REPEATED_WORDS.format(w="w")}))[0],
      'n_symbols', cast(length(regexp_replace({text}, '[^#*$%&|<>]+', '')) as long),
      'n_dup_lines', transform(array({lines}), l -> cast(size(l) - size(array_distinct(l)) as long))[0])"""


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _is_plain(line: Column) -> Column:
    """True for a line with few decorative marks that is no menu."""
    chars = F.length(line)
    marks = F.length(F.regexp_replace(line, r"[^!#*$%&^~=_|<>\\]+", ""))
    separators = F.length(F.regexp_replace(line, r"[^|>»•·]+", ""))
    menu = line.rlike(SEPARATOR_RUN) & (separators * CHARS_PER_SEPARATOR >= chars)
    return (marks * CHARS_PER_MARK <= chars) & ~menu


def _is_torn(line: Column, following: Column, width: Column) -> Column:
    """True where a line ends for want of room and its sentence goes on in the next."""
    filled = F.length(line) + F.length(F.regexp_extract(following, FIRST_WORD, 1)) >= FILLED_SHARE * width
    ended = F.substring(F.rtrim(line), -5, 5).rlike(ENDS_SENTENCE)
    short = (F.length(line) <= MAX_WIDTH) & (F.length(following) <= MAX_WIDTH)
    worded = line.rlike(r"\S") & following.rlike(r"\S")
    return short & ~ended & filled & worded & _is_plain(line) & _is_plain(following)


def _join_torn(lines: Column) -> Column:
    """The lines of a block, with those of a torn sentence as one string."""
    lengths = F.filter(F.transform(lines, F.length), lambda n: n <= MAX_WIDTH)
    starts = _bound(
        F.greatest(F.lit(MIN_WIDTH), F.array_max(lengths)),
        lambda width: F.filter(
            F.sequence(F.lit(0), F.size(lines) - 1),
            lambda i: (i == 0) | ~_is_torn(F.get(lines, i - 1), F.get(lines, i), width),
        ),
    )

    def joined(starts: Column) -> Column:
        def part(start: Column, k: Column) -> Column:
            end = F.coalesce(F.get(starts, k + 1), F.size(lines))
            return F.array_join(F.slice(lines, start + 1, end - start), "\n")

        return F.transform(starts, part)

    return _bound(starts, joined)


def split_lines(text: Column) -> Column:
    """The lines of a text; lines that wrapping has torn out of a sentence stay together."""
    return F.flatten(F.transform(F.split(text, BLOCK_BREAK), lambda block: _bound(F.split(block, "\n"), _join_torn)))


def line_passes(line: Column) -> Column:
    """True for a line of running text; blank lines pass.

    Running text has a sentence end, if its script has any, is no menu, holds few
    decorative marks, and is no short line with a boilerplate phrase.
    """
    chars = F.length(line)
    sentence = line.rlike(SENTENCE_END) | line.rlike(SCRIPT_END) | (2 * F.length(F.regexp_replace(line, NOT_UNMARKED, "")) >= chars)
    phrase = F.translate(line, "\n", " ").rlike(f"(?i)\\b({BOILERPLATE})\\b")
    boilerplate = (chars <= BOILERPLATE_CHARS) & phrase
    return ~line.rlike(r"\S") | (sentence & _is_plain(line) & ~boilerplate)


def clean_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row: Column | None = None
) -> DataFrame:
    """One row per input row: ``doc_id``, the cleaned ``text``, the base counts
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, then
    ``base_failed``, ``kept`` and ``n_lines_removed``.  Other columns are left out;
    ``row``, if given, is a further column to carry along, named ``row``.
    """
    carried = [row.alias("row")] if row is not None else []
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *carried)
    others = source.columns[2:]
    judged = source.select(
        "doc_id",
        "text",
        F.expr(_base_counts("text")).alias("base"),
        F.filter(split_lines(F.col("text")), line_passes).alias("good"),
        F.size(F.split("text", "\n")).alias("n_lines"),
        *others,
    )
    counted = judged.select(
        "doc_id",
        F.array_join("good", "\n").alias("cleaned"),
        F.length("text").alias("n_chars"),
        "base.words.n_words",
        "base.words.word_chars",
        "base.n_symbols",
        "base.n_dup_lines",
        "base.words.n_repeat_words",
        (F.col("n_lines") - F.size(F.flatten(F.transform("good", lambda g: F.split(g, "\n"))))).alias("n_lines_removed"),
        *others,
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return counted.select(
        "doc_id",
        F.col("cleaned").alias("text"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.length("cleaned") >= MIN_KEPT_SHARE * F.col("n_chars"))).alias("kept"),
        "n_lines_removed",
        *others,
    )
