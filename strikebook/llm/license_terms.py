"""Categorise licences and evaluate SPDX expressions such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`."""

import re
from typing import NamedTuple

# Licence categories, ordered from least to most permissive.
LICENSE_CATEGORIES = "proprietary unknown non-commercial no-derivatives copyleft weak-copyleft permissive public-domain".split()

# SPDX identifier families in each category. Identifiers are assigned to a family by longest prefix match.
_FAMILIES_BY_CATEGORY = {
    "proprietary": ("all-rights-reserved", "busl"),
    "non-commercial": ("cc-by-nc", "polyform-noncommercial"),
    "no-derivatives": ("cc-by-nd",),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl", "sspl"),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "permissive": (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "postgresql",
        "psf",
        "python",
        "zlib",
    ),
    "public-domain": ("0bsd", "cc0", "public-domain", "unlicense"),
}
_PERMISSIVENESS_BY_FAMILY = {
    family: LICENSE_CATEGORIES.index(category)
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families
}
# Exceptions that allow linking to a copyleft work without inheriting its licence.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = 4
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseExpression(NamedTuple):
    """A normalised licence expression, its index in `LICENSE_CATEGORIES` (`freedom`) and its operator precedence."""

    text: str
    freedom: int
    precedence: int = _ATOM_PRECEDENCE


def single(identifier: str) -> LicenseExpression:
    """Build an expression for one lower-case licence identifier. Unlisted families get the "unknown" category."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    matches = (
        _PERMISSIVENESS_BY_FAMILY[family]
        for family in prefixes
        if family in _PERMISSIVENESS_BY_FAMILY
    )
    return LicenseExpression(
        identifier, next(matches, LICENSE_CATEGORIES.index("unknown"))
    )


def combine(
    operator: str, left: LicenseExpression, right: LicenseExpression
) -> LicenseExpression:
    """Combine two expressions with an SPDX operator.

    `or` takes the more permissive category, `and` takes the stricter, and `with` a linking exception turns copyleft
    into weak copyleft.
    """
    if operator != "with":
        permissiveness = (max if operator == "or" else min)(left.freedom, right.freedom)
    elif min(left.precedence, right.precedence) < _ATOM_PRECEDENCE:
        raise ValueError("WITH joins one licence and one exception")
    elif LICENSE_CATEGORIES[left.freedom] == "copyleft" and right.text.startswith(
        _LINKING_EXCEPTIONS
    ):
        permissiveness = LICENSE_CATEGORIES.index("weak-copyleft")
    else:
        permissiveness = left.freedom
    precedence = _PRECEDENCE[operator]
    operands = (
        operand.text if operand.precedence >= precedence else f"({operand.text})"
        for operand in (left, right)
    )
    return LicenseExpression(
        f" {operator.upper()} ".join(operands), permissiveness, precedence
    )


def parse_expression(line: str) -> tuple[LicenseExpression, set[str]]:
    """Return the expression at the start of `line` and its licence identifiers. Raises ValueError if it is malformed.

    Parsing stops at the first token that can't continue the expression, such as a comment terminator or trailing prose.
    """
    stack: list[LicenseExpression] = []
    postfix = _to_postfix(line.lower())
    for token in postfix:
        if token in _PRECEDENCE:
            stack[-2:] = [combine(token, *stack[-2:])]
        else:
            stack.append(single(token))
    identifiers = {
        token
        for token, next_token in zip(postfix, [*postfix[1:], ""])
        if token not in _PRECEDENCE and next_token != "with"
    }
    return stack[0], identifiers


def _to_postfix(line: str) -> list[str]:
    """Convert an infix expression to postfix tokens using Dijkstra's shunting-yard algorithm."""
    output: list[str] = []
    operator_stack: list[str] = []
    position, depth, expects_operand = 0, 0, True
    while match := _TOKEN_PATTERN.match(line, position):
        token, position = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1]
