"""Strict parsers for JSON values stored as variants. Each takes and returns a Spark SQL expression.

A variant preserves distinctions that ``from_json`` loses: a missing key is SQL null, while JSON null is a
value, and ``"true"`` is not ``true``. The feed's defaults and validation errors depend on both distinctions.
"""

WRAPPED_ROOT = "$[0]"

_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_NON_ASCII = r"\P{ASCII}|\\u(?!00[0-7])"

# Deeper variants would overflow the stack, and the parser's key length limit is not configurable.
_MAX_DEPTH, _MAX_KEY_LENGTH = 1_000, 50_000
_NO_LIMIT = 2**31 - 1
PARSER_LIMITS = (
    f"{_MAX_DEPTH - 1} levels of nesting or {_MAX_KEY_LENGTH} characters per key"
)


def parse_wrapped_json(text: str) -> str:
    """Parse JSON text into a variant with its value at ``WRAPPED_ROOT``, or null if parsing fails.

    Spark's parser stops after the first value and ignores trailing content. Parsing
    ``[text, hash of text]`` instead lets ``is_single_object`` verify that the whole text was consumed.
    Text that the fast parser rejects is parsed again without the number and string length limits.
    """
    wrapped = f"concat('[', {text}, ',', string(xxhash64({text})), ']')"
    return f"coalesce(try_parse_json({wrapped}), CAST({_from_json(wrapped, 'array<variant>', _MAX_DEPTH)} AS variant))"


def exceeds_parser_limits(text: str) -> str:
    """Check whether text is one valid JSON object that exceeds ``PARSER_LIMITS``. Skips values to avoid recursion."""

    def is_skippable(value: str, max_depth: int) -> str:
        wrapped = f"""concat('{{"value":', {value}, ',"seal":', string(xxhash64({text})), '}}')"""
        return f"({_from_json(wrapped, 'seal bigint', max_depth)}.seal <=> xxhash64({text}))"

    with_short_keys = rf"""regexp_replace({text}, r'"[^"\\\x00-\x1F]{{{_MAX_KEY_LENGTH},}}+"(?=\s*:)', '""')"""
    is_valid = (
        rf"{text} RLIKE r'\A\s*\{{' AND {is_skippable(with_short_keys, _NO_LIMIT)}"
    )
    return f"({is_valid} AND NOT {is_skippable(text, _MAX_DEPTH)})"


def _from_json(text: str, data_type: str, max_depth: int) -> str:
    return f"""from_json({text}, '{data_type}', map(
        'maxNestingDepth', '{max_depth}', 'maxNumLen', '{_NO_LIMIT}', 'maxStringLen', '{_NO_LIMIT}',
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def is_single_object(wrapped: str, text: str) -> str:
    """Check whether ``text``, parsed by ``parse_wrapped_json``, is exactly one JSON object."""
    return f"(try_variant_get({wrapped}, '$[1]', 'bigint') <=> xxhash64({text}) AND {is_object(wrapped, WRAPPED_ROOT)})"


def has_charset_mismatch(text: str) -> str:
    """Check whether this executor would corrupt the JSON text's strings when reading them from a variant.

    Spark decodes them in the JVM's default charset, which Java 17 takes from the locale. The probe
    references ``text`` so that it runs on the executor instead of being constant-folded during planning.
    """
    probe = f"CAST(CAST(concat('é', left({text}, 0)) AS variant) AS string)"
    return f"({probe} != 'é' AND {text} RLIKE r'{_NON_ASCII}')"


def is_present(value: str, path: str) -> str:
    """Check whether ``path`` exists. JSON null counts as present."""
    return f"(try_variant_get({value}, '{path}') IS NOT NULL)"


def is_object(value: str, path: str) -> str:
    """Check whether the value at ``path`` is a JSON object."""
    return f"(try_variant_get({value}, '{path}', 'struct<>') IS NOT NULL)"


def is_non_object(value: str, path: str) -> str:
    """Check whether ``path`` exists and its value is not a JSON object."""
    return f"(NOT {is_object(value, path)} AND {is_present(value, path)})"


def scalar_type(value: str) -> str:
    """Return a scalar's JSON type (``string``, ``number``, ``boolean`` or ``null``), otherwise SQL null."""
    return f"""try_element_at(
        map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',
            'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number'),
        substring_index(schema_of_variant({value}), '(', 1))"""


def parse_text(value: str) -> str:
    """Return the unescaped JSON string. JSON null becomes SQL null."""
    return f"try_cast({value} AS string)"


def parse_measure(value: str) -> str:
    """Parse a JSON number or decimal string as a double, otherwise null. A plain cast accepts ``1d`` and ``true``."""
    decimal = (
        f"try_cast(regexp_extract({parse_text(value)}, r'{_DECIMAL}', 0) AS double)"
    )
    overflow_fallback = (
        f"if(schema_of_variant({value}) = 'DOUBLE', try_cast({value} AS double), NULL)"
    )
    return f"coalesce({decimal}, {overflow_fallback})"


def flag_to_int(value: str) -> str:
    """Convert a JSON boolean to 1 or 0. Any other value becomes null."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', bigint(try_cast({value} AS boolean)), NULL)"


def nested_default(value: str, parsed: str, default: str) -> str:
    """Return ``default`` if the value or any parent is missing, otherwise ``parsed``, even if it is null."""
    return f"if({value} IS NULL, {default}, {parsed})"
