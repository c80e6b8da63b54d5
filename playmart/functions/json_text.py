"""Extract the raw source text of a JSON object's members, which parsers discard.

These functions take and return SQL expressions. The input must be one well-formed JSON object.
"""

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches up to and including the next bracket, brace or comma outside a string literal.
_SEGMENT_PATTERN = rf'(?:[^"\[\]{{}},]++|{_STRING_PATTERN})*+[\[\]{{}},]'
_MEMBER_PATTERN = rf"(?s)^\s*+({_STRING_PATTERN})\s*+:\s*+(.*\S)"
# Matches Unicode escapes that could encode a digit, letter or underscore in a key.
_ESCAPED_NAME_PATTERN = r"\\u00[3-7]"


def _split_members_sql(json_expr: str) -> str:
    """Build SQL that splits ``json_expr`` at top-level braces and commas.

    Scans the input once, tracking nesting depth.
    """
    is_opening = "right(piece, 1) IN ('{', '[')"
    end_offset = "scan.read + length(piece)"
    return f"""aggregate(
        regexp_extract_all({json_expr}, r'\\G{_SEGMENT_PATTERN}', 0),
        named_struct('depth', 0, 'read', 0, 'cuts', CAST(array() AS ARRAY<INT>)),
        (scan, piece) -> named_struct(
            'depth', scan.depth + IF({is_opening}, 1, IF(endswith(piece, ','), 0, -1)),
            'read', {end_offset},
            'cuts', IF(scan.depth = IF({is_opening}, 0, 1), array_append(scan.cuts, {end_offset}), scan.cuts)),
        scan -> transform(
            slice(scan.cuts, 2, size(scan.cuts)),
            (cut, place) -> substring({json_expr}, scan.cuts[place] + 1, cut - scan.cuts[place] - 1)))"""


def members(json_expr: str) -> str:
    """Build SQL listing top-level members in order, as decoded ``field`` and raw ``json_text``."""
    key, value = (
        f"regexp_extract(member, r'{_MEMBER_PATTERN}', {group})" for group in (1, 2)
    )
    return f"""transform(
        filter({_split_members_sql(json_expr)}, member -> contains(member, ':')),
        member -> named_struct(
            'field', json_object_keys(concat('{{', {key}, ':0}}'))[0], 'json_text', {value}))"""


def raw_value_sql(json_expr: str, field: str) -> str:
    """Build SQL that extracts the raw value of the last top-level member named ``field``.

    ``field`` must be a simple identifier. String values yield an empty string.
    """
    can_use_fast_path = f"""locate('{{', {json_expr}, 2) = 0 AND NOT contains({json_expr}, '[')
        AND {json_expr} NOT RLIKE r'{_ESCAPED_NAME_PATTERN}'"""
    # Fast path: without nesting or escaped keys, a regex search gives the same result as a full scan.
    value_pattern = rf'(?s)^.*[{{,]\s*"{field}"\s*:\s*([^\s,"}}]*+)'
    last_member = f"try_element_at(filter({members(json_expr)}, member -> member.field = '{field}'), -1)"
    return f"""IF({can_use_fast_path},
        regexp_extract({json_expr}, r'{value_pattern}', 1),
        regexp_extract({last_member}.json_text, r'(?s)^[^"].*', 0))"""
