"""Parse and score license expressions such as ``(MIT OR GPL-2.0+) AND Apache-2.0 WITH LLVM-exception``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

# Permissiveness score of each license family, from 0 (no reuse allowed) to 1 (reuse without conditions).
# The scores rank the families for filtering and are not legal advice.
PERMISSIVENESS = {
    "public-domain": 1.0,
    "mit": 0.9,
    "bsd": 0.9,
    "isc": 0.9,
    "zlib": 0.9,
    "apache": 0.85,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gfdl": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-nc-sa": 0.15,
    "cc-by-nc-nd": 0.1,
    "unknown": 0.1,
    "all-rights-reserved": 0.0,
}

# SPDX identifier prefixes that differ from their family name.
ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}

# A license exception waives some conditions, so it raises the score by this fraction of the gap to 1.
EXCEPTION_BONUS = 0.25

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted([*PERMISSIVENESS, *ALIASES], key=len, reverse=True))})(?:v?[0-9]|[^a-z]|$)"
)


class ExpressionError(ValueError):
    """Raised when the tokens do not form a valid license expression."""


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated expression: its canonical ``text``, permissiveness score (``freedom``) and license ``families``."""

    text: str
    freedom: float
    families: frozenset[str]
    operator: str | None = None

    @classmethod
    def of(cls, identifier: str) -> LicenseTerms:
        match = _FAMILY_PATTERN.match(identifier)
        family = ALIASES.get(match[1], match[1]) if match else "unknown"
        return cls(identifier, PERMISSIVENESS[family], frozenset([family]))

    def combined(self, operator: str, other: LicenseTerms) -> LicenseTerms:
        """Apply an operator: ``or`` takes the higher score, ``and`` the lower, and ``with`` adds a license exception."""
        if operator == "with" and (self.operator or other.operator):
            raise ExpressionError(
                "'with' joins a single licence and a single exception"
            )
        text = (
            f"{self._operand(operator)} {operator.upper()} {other._operand(operator)}"
        )
        if operator == "with":
            return LicenseTerms(
                text,
                self.freedom + EXCEPTION_BONUS * (1 - self.freedom),
                self.families,
                operator,
            )
        combine_scores = max if operator == "or" else min
        return LicenseTerms(
            text,
            combine_scores(self.freedom, other.freedom),
            self.families | other.families,
            operator,
        )

    def _operand(self, operator: str) -> str:
        return (
            f"({self.text})"
            if self.operator and _PRECEDENCE[self.operator] < _PRECEDENCE[operator]
            else self.text
        )


def tokenize_expression(text: str, start: int = 0) -> list[str]:
    """Return the tokens of the longest well-formed expression that begins at ``start`` in lowercase text.

    A license tag is often followed by prose or a comment terminator, which is not part of the expression.
    """
    tokens = []
    valid_length = 0
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].rstrip(".:-"), match.end()
        if expects_operand == (token == ")" or token in _PRECEDENCE) or (
            token == ")" and not depth
        ):
            break
        tokens.append(token)
        depth += (token == "(") - (token == ")")
        expects_operand = token == "(" or token in _PRECEDENCE
        if not (depth or expects_operand):
            valid_length = len(tokens)
        if token != match[1]:
            break
    return tokens[:valid_length]


def evaluate_expression(tokens: Iterable[str]) -> LicenseTerms:
    """Evaluate lowercase tokens with the shunting-yard algorithm. ``with`` binds tightest, and ``or`` loosest."""
    operands: list[LicenseTerms] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right = operands.pop()
            operands.append(operands.pop().combined(operators.pop(), right))

    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ExpressionError(f"Unexpected '{token}'")
        if token == "(":
            operators.append(token)
        elif token == ")":
            apply_operators(1)
            if not operators:
                raise ExpressionError("A bracket is closed that was never opened")
            operators.pop()
        elif token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
        else:
            operands.append(LicenseTerms.of(token))
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operators:
        raise ExpressionError("The expression is incomplete")
    apply_operators(1)
    return operands[0]
