"""Slow, pure-Python reference implementations for testing the Spark parsers and text functions."""

import json
import re

AMOUNT_KEYS = ("Price", "TradeDiscount", "MRP", "CouponSaving", "PromotionSaving")
PRODUCT_KEYS = ("ProductId", *AMOUNT_KEYS[:3], "Size", *AMOUNT_KEYS[3:], "Quantity")


def split(text, separator):
    parts = text.split(separator)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def whole_number(text, bits=32):
    is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def decimal(text):
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_item_map(text):
    """Parse an item map into (name, count) entries, or return None if it is malformed."""
    if len(text) < 2 or text[0] != "{" or text[-1] != "}":
        return None
    entries = []
    for entry in text[1:-1].split(",") if text[1:-1].strip(" ") else []:
        key, _, count = (part.strip(" ") for part in entry.partition(":"))
        is_quoted = len(key) > 1 and key[0] == key[-1] and key[0] in "\"'"
        if (
            not is_quoted
            or set(key[1:-1]) & set("\"'\\")
            or whole_number(count) is None
        ):
            return None
        entries.append((key[1:-1], int(count)))
    return entries


def product_list(text):
    """Parse a product list, returning the strict-mode reject reason and the lenient-mode rows."""
    if len(text) < 4:
        return "short_list", []
    parsers = {key: decimal if key in AMOUNT_KEYS else str for key in PRODUCT_KEYS} | {
        "Quantity": whole_number
    }
    defaults = {
        key: parse("0") if parse is not str else "" for key, parse in parsers.items()
    }
    reasons, rows = set(), []
    for record in split(text[2:-2], "},{"):
        values = {}
        for pair in split(record, ","):
            key, value, *_ = [*split(pair, "="), None, None]
            if key in PRODUCT_KEYS:
                values[key] = None if value is None else parsers[key](value)
                if values[key] is None:
                    return "bad_value", []
            elif value is None:
                reasons.add("bare_key")
        if len(values) < len(PRODUCT_KEYS):
            reasons.add("missing_key")
        rows.append(tuple((defaults | values).values()))
    return max(reasons, default=None), rows


def parse_json_object(line):
    """Parse the entire line as a JSON object, or return None if it is not one."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def remove_runs(text, run_length):
    characters = sorted(set(text), key=text.index)
    for character in characters * len(characters):
        text = re.sub(f"{re.escape(character)}{{{run_length}}}", "", text)
    return text


def remove_runs_fully(text, run_length):
    deleted = 1
    while deleted:
        text, deleted = re.subn(
            rf"(.)\1{{{run_length - 1}}}", "", text, count=1, flags=re.DOTALL
        )
    return text


def compute_covering_span(text):
    substrings = (
        text[start:end] for end in range(len(text) + 1) for start in range(end + 1)
    )
    return min(
        len(substring) for substring in substrings if set(substring) == set(text)
    )


def edit_distance(left, right, substitution=1):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            replace_cost = prev_row[j] + substitution * (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, replace_cost))
    return row[-1]
