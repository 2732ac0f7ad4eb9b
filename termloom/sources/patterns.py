"""Glob patterns in Spark reader syntax that tasks can match one directory level at a time."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import groupby

from pyspark import cloudpickle

from termloom.sources.files import HIDING_MARKS

# Matches an escaped character, a bracketed character class, or any other single character.
_TOKEN = re.compile(r"\\.|\[[!^]?+(?:\\.|[^\\\]])+\]|.", re.DOTALL)
_LITERAL_DIR_PREFIX = re.compile(r"[^\\*?\[{]*/")
_NOT_HIDDEN = f"(?![{re.escape(''.join(HIDING_MARKS))}])"

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PathPattern:
    """An absolute glob pattern supporting ``*``, ``?``, ``[a-c]``, ``[!a]``, ``{one,two/three}`` and backslash escapes.

    As in a shell, wildcards match within a single path segment, and a leading wildcard does not match hidden names.
    """

    def __init__(self, pattern: str):
        #: the longest literal directory prefix, including the trailing slash
        self.base = _LITERAL_DIR_PREFIX.match(pattern)[0]
        try:
            expansions = _expand_braces(_TOKEN.findall(pattern.removeprefix(self.base)))
            self._routes = [
                list(_compile_segments(expansion)) for expansion in expansions
            ]
        except (ValueError, re.error) as error:
            raise ValueError(f"malformed pattern {pattern}: {error}") from error

    def matches(self, path: str) -> bool:
        """Return whether a path under `base` matches the pattern."""
        return 0 in self._names_to_go(path)

    def leads_on(self, folder: str) -> bool:
        """Return whether a directory under `base` may contain matches."""
        return any(self._names_to_go(folder))

    def _names_to_go(self, path: str) -> Iterator[int]:
        segments = path.removeprefix(self.base).split("/")
        for segment_patterns in self._routes:
            if len(segment_patterns) >= len(segments) and all(
                map(re.Pattern.fullmatch, segment_patterns, segments)
            ):
                yield len(segment_patterns) - len(segments)


def _expand_braces(tokens: list[str]) -> list[list[str]]:
    """Expand braces into one token list per combination of alternatives."""
    expansions, brace_stack = [[]], []
    for token in tokens:
        if token == "{":
            brace_stack.append((expansions, []))
        elif token == "," and brace_stack:
            prefixes, alternatives = brace_stack[-1]
            alternatives += expansions
            expansions = prefixes
        elif token == "}" and brace_stack:
            expansions = brace_stack.pop()[1] + expansions
        else:
            expansions = [[*expansion, token] for expansion in expansions]
    if brace_stack or "[" in tokens or "\\" in tokens:
        raise ValueError("a bracket or an escape is left open")
    return expansions


def _compile_segments(tokens: list[str]) -> Iterator[re.Pattern]:
    for is_slash, (first, *rest) in groupby(tokens, lambda token: token == "/"):
        if not is_slash:
            lookahead = _NOT_HIDDEN if first[0] in "*?[" else ""
            yield re.compile(
                lookahead + "".join(map(_token_to_regex, [first, *rest])), re.DOTALL
            )


def _token_to_regex(token: str) -> str:
    if token.startswith("["):
        is_negated = token[1] in "!^"
        members = re.findall(r"(?s)\\?.", token[1 + is_negated : -1])
        return f"[{'^' * is_negated}{''.join(item if item == '-' else re.escape(item[-1]) for item in members)}]"
    return {"*": ".*", "?": "."}.get(token) or re.escape(token[-1])
