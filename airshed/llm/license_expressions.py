"""Parse SPDX licence expressions with the shunting-yard algorithm and score how restrictive they are."""

import re
from collections.abc import Iterable, Mapping
from types import MappingProxyType

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no permission, or an unknown licence).
RESTRICTIONS = MappingProxyType(
    {
        **dict.fromkeys(["0bsd", "cc0", "unlicense"], 0.0),
        **dict.fromkeys(["apache", "bsd", "bsl", "cc-by", "isc", "mit", "zlib"], 0.2),
        **dict.fromkeys(["epl", "lgpl", "mpl"], 0.4),
        **dict.fromkeys(["cc-by-sa", "gfdl", "gpl"], 0.6),
        "agpl": 0.7,
        **dict.fromkeys(["cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd"], 0.9),
        "proprietary": 1.0,
    }
)

# Exceptions that permit linking. They cap a known licence's restriction score at that of the LGPL.
LINKING_EXCEPTIONS = frozenset(
    ["classpath-exception", "font-exception", "gcc-exception", "llvm-exception"]
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")
_VERSION = re.compile(r"-\d.*|\+$")


def get_license_family(identifier: str) -> str:
    """Strip the version from a lower-case identifier, e.g. ``gpl-2.0-or-later`` becomes ``gpl``."""
    return _VERSION.sub("", identifier)


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a lower-case line to postfix. Raises ``ValueError`` if it is malformed.

    Precedence from highest to lowest is ``with``, ``and``, ``or``. Trailing text after a complete expression, such
    as a comment terminator, is ignored.
    """
    output: list[str] = []
    operators: list[str] = []
    expects_operand = True
    for token in (match[0] for match in _TOKEN.finditer(line)):
        if expects_operand and token == "(":
            operators.append(token)
        elif (
            expects_operand
            and token.isascii()
            and token[0].isalnum()
            and token not in _PRECEDENCE
        ):
            output.append(token)
            expects_operand = False
        elif expects_operand or token not in (*_PRECEDENCE, ")"):
            break
        else:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                break
    if expects_operand or "(" in operators:
        raise ValueError("incomplete licence expression")
    return output + operators[::-1]


def evaluate(
    postfix: Iterable[str], restrictions: Mapping[str, float]
) -> tuple[float, set[str]]:
    """Return a postfix expression's restriction score and the licence families it contains.

    ``or`` takes the less restrictive operand, since the user may choose, and ``and`` takes the more restrictive.
    ``with`` applies an exception to a single licence and raises ``ValueError`` if either operand is compound.
    """
    operands: list[tuple[float, set[str], bool]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append(
                (
                    restrictions.get(get_license_family(token), 1.0),
                    {get_license_family(token)},
                    True,
                )
            )
            continue
        (right, right_families, right_is_simple), (left, families, left_is_simple) = (
            operands.pop(),
            operands.pop(),
        )
        if token != "with":
            operands.append(
                (
                    (min if token == "or" else max)(left, right),
                    families | right_families,
                    False,
                )
            )
        elif left_is_simple and right_is_simple:
            capped = (
                min(left, restrictions.get("lgpl", left))
                if right_families <= LINKING_EXCEPTIONS
                else left
            )
            operands.append(
                (capped if families <= restrictions.keys() else left, families, False)
            )
        else:
            raise ValueError("an exception applies to a single licence")
    restriction, families, _ = operands.pop()
    return restriction, families
