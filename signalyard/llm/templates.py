"""Tokenize text into templates where numbers, units, names and pronouns are typed placeholders.

Every text also has a literal variant without placeholders. It matches verbatim copies regardless of
case and formatting, and covers items that are too short or have too few fixed words to form a template.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftrightunsigned,
    split,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

# A token's shape is its hash if it is a fixed word, or one of these placeholder codes otherwise.
NUMBER, UNIT, PRONOUN, NAME = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".upper().split()
# Currency, percentage, length, mass, volume, time and temperature.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    ° degree degrees celsius fahrenheit
""".upper().split()
# Gendered pronouns, which can change when a person's name is substituted.
PRONOUNS = "he she him her his hers himself herself".upper().split()

# Scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
HAN_NUMERALS = "零一二两三四五六七八九十百千万亿"

# Sentinel hash for a window with too few fixed words, which would match any list of numbers or names.
NO_TEMPLATE_HASH = 0
_MIN_FIXED_WORDS = 2
_LETTER = rf"[A-Za-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]"
_DIGITS = "[0-9]++(?:[.,][0-9]++)*+"
_NUMBER_SEPARATORS = " /-"
# A three-letter lookahead rejects most words without trying every number word.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[n] for word in NUMBER_WORDS}))}]" for n in range(3)
)
_NUMBER = rf"(?:{_DIGITS}|(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER}))"
_NAME = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_TOKEN = (
    f"(?! )(?:{_NUMBER}(?:(?:(?i:(?<=hundred|thousand) and )|[{_NUMBER_SEPARATORS}]){_NUMBER})*+"
    f"|{_NAME}(?:[ -]{_NAME})*+"
    f"|{_LETTER}++"
    f"|[{HAN_NUMERALS}]++"
    r"|[\p{L}\p{N}]\p{M}*+"
    "|[$€£¥%°])"
)


def is_placeholder(shape: Column) -> Column:
    return shiftrightunsigned(shape, NAME.bit_length()) == 0


def _token_shape(token: Column, value: Column) -> Column:
    first_word = substring_index(substring_index(value, " ", 1), "-", 1)
    is_number = value.substr(1, 1).isin(*"0123456789", *HAN_NUMERALS) | first_word.isin(
        NUMBER_WORDS
    )
    return (
        when(is_number, NUMBER)
        .when(value.isin(UNITS), UNIT)
        .when(value.isin(PRONOUNS), PRONOUN)
        .when(token.rlike(r"\A\p{Lu}\p{Ll}"), NAME)
        .otherwise(xxhash64(value))
    )


def tokenize_variants(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into template and literal rows with ``literal``, ``values`` and ``shapes``.

    Values are upper-cased tokens without punctuation; in scripts without spaces, each letter is a
    token. In the template variant, consecutive capitalised words anywhere in the text form one name
    and consecutive numbers form one number, so substituting a longer value does not shift positions.
    """
    passthrough_cols = texts_df.drop("text").columns
    is_literal = col("reading") == 1
    # Tokenize only once, then split multi-word tokens on their separators to get the literal tokens.
    literal_tokens = col("runs")
    for separator in _NUMBER_SEPARATORS:
        literal_tokens = replace(literal_tokens, lit(separator), lit("\n"))
    variants = posexplode(array("runs", literal_tokens)).alias("reading", "listed")
    shapes = when(is_literal, transform("values", lambda value: xxhash64(value)))
    return (
        texts_df.withColumn(
            "tokens", explode(array(regexp_extract_all("text", lit(_TOKEN), 0)))
        )
        .filter(F.size("tokens") > 0)
        .withColumn("runs", explode(array(upper(array_join("tokens", "\n")))))
        .select(*passthrough_cols, "tokens", variants)
        .withColumn("values", split("listed", "\n"))
        .withColumn(
            "shapes", shapes.otherwise(zip_with("tokens", "values", _token_shape))
        )
        .select(*passthrough_cols, is_literal.alias("literal"), "values", "shapes")
    )


def windows(tokenized_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode into sliding windows of the given ``lengths``, with 0-based ``place``, ``length`` and ``hash``."""
    size = F.size("shapes")
    starts = when(size >= min(lengths), sequence(lit(0), size - min(lengths)))
    length = explode(lit(list(lengths))) if len(lengths) > 1 else lit(lengths[0])
    return (
        tokenized_df.withColumn("place", explode(starts))
        .withColumn("length", length)
        .filter(col("place") + col("length") <= size)
        .withColumn("hash", _window_hash(max(lengths)))
    )


def slice_window(column: str) -> Column:
    """Return the slice of the array ``column`` covered by a row from ``windows``."""
    return F.slice(column, col("place") + 1, "length")


def _window_hash(max_length: int) -> Column:
    start, length = col("place"), col("length")
    shapes = [
        when(offset < length, get("shapes", start + offset))
        for offset in range(max_length)
    ]
    fixed_word_count = reduce(
        add, (when(~is_placeholder(shape), 1).otherwise(0) for shape in shapes)
    )
    is_matchable = col("literal") | (fixed_word_count >= _MIN_FIXED_WORDS)
    return when(is_matchable, xxhash64("literal", *shapes)).otherwise(NO_TEMPLATE_HASH)
