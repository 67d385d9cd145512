"""Which elements of a page its style rules show and hide.

Reads what matters for visibility: ``display`` and ``visibility`` in rules
for tags, classes and ids, alone, combined, or below other elements.  Rules
that depend on the device or on what a reader does (``@media``, ``:hover``)
are taken as not applying.
"""

from __future__ import annotations

import re
from collections import defaultdict

#: Browsers nest elements no deeper.
DEEPEST = 512

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_MARK = re.compile(r"[{};]")
_VALUE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
_ELEMENT = re.compile(r"(\*|[\w-]+)?((?:[.#][\w-]+)*)")


def declared(body: str) -> dict[str, tuple[bool, bool]]:
    """Of ``display`` and ``visibility``, those that are set: whether important, and whether they hide."""
    found: dict[str, tuple[bool, bool]] = {}
    for name, value, important in _VALUE.findall(body):
        rule = bool(important), value.lower() in ("none", "hidden", "collapse")
        if rule[0] >= found.get(name.lower(), rule)[0]:
            found[name.lower()] = rule
    return found


def _elements(selector: str) -> list[tuple[str, str, frozenset, frozenset]] | None:
    """(combinator before it, tag, classes, ids) for each part of a selector, the last first; None if it isn't understood."""
    parts, combinator = [], " "
    for word in selector.replace(">", " > ").split():
        if word == ">":
            combinator = ">"
            continue
        match = _ELEMENT.fullmatch(word)
        if not match:
            return None
        names = re.findall(r"[.#][\w-]+", match[2])
        parts.append((combinator, (match[1] or "*").lower(), frozenset(n[1:] for n in names if n[0] == "."), frozenset(n[1:] for n in names if n[0] == "#")))
        combinator = " "
    return parts[::-1] or None


def _fits(node, part) -> bool:
    _, tag, classes, ids = part
    return (tag in ("*", node.tag) and ids <= {node.attrs.get("id")}
            and (not classes or classes <= set((node.attrs.get("class") or "").split())))


def _matches(parts: list, node, above: list) -> bool:
    """Whether a selector fits an element that stands below ``above``.

    Parts joined by ``>`` have to stand right above each other.  Each such
    chain takes the lowest place it fits, which leaves most for the rest.
    """
    chains = [[parts[0]]]
    for lower, part in zip(parts, parts[1:]):
        if lower[0] == ">":
            chains[-1].append(part)
        else:
            chains.append([part])
    line = [*above[-DEEPEST:], node]
    end = len(line)
    for k, chain in enumerate(chains):
        places = range(end, len(chain) - 1, -1) if k else [end]
        end = next((e - len(chain) for e in places if e >= len(chain) and all(_fits(line[e - 1 - i], p) for i, p in enumerate(chain))), -1)
        if end < 0:
            return False
    return True


class Styles:
    """Rules that show or hide elements, kept by the last name in their selectors."""

    def __init__(self) -> None:
        self.rules: dict[str, dict[str, tuple]] = defaultdict(dict)
        self.read = 0

    def add(self, css: str) -> None:
        """Read the rules of a style element in one pass."""
        css, start, skipped = _COMMENT.sub(" ", css), 0, 0
        selector = None
        for mark in _MARK.finditer(css):
            kind = mark[0]
            if skipped:  # inside an at-rule
                skipped += {"{": 1, "}": -1, ";": 0}[kind]
            elif kind == "{" and selector is None:
                selector = css[start:mark.start()]
                if selector.lstrip().startswith("@"):
                    selector, skipped = None, 1
            elif kind == "}":
                if selector is not None:
                    self._keep(selector, css[start:mark.start()])
                selector = None
            elif selector is not None:
                continue  # the rule's body goes on
            start = mark.end()

    def _keep(self, selectors: str, body: str) -> None:
        values = declared(body)
        for selector in selectors.split(",") if values else ():
            parts = _elements(selector)
            if parts:
                self.read += 1
                weight = tuple(sum(len(p[k]) for p in parts) for k in (3, 2)) + (sum(p[1] != "*" for p in parts),)
                _, tag, classes, ids = parts[0]
                last = next((f"#{i}" for i in ids), None) or next((f".{c}" for c in classes), None) or tag
                own = self.rules[last].setdefault(" ".join(selector.split()), (parts, weight, {}))[2]
                for name, (important, hides) in values.items():
                    if important >= own.get(name, (important,))[0]:
                        own[name] = important, hides, self.read

    def look(self, node, above: list) -> tuple[bool | None, bool | None]:
        """Whether the element's display and visibility are set to hide it (None: not set)."""
        best = {name: ((important, True), hides) for name, (important, hides) in declared(node.attrs.get("style") or "").items()}
        if self.rules:
            names = [node.tag, "*", f"#{node.attrs.get('id')}", *(f".{c}" for c in set((node.attrs.get("class") or "").split()))]
            for parts, weight, values in (r for n in names for r in self.rules.get(n, {}).values()):
                if _fits(node, parts[0]) and (len(parts) == 1 or _matches(parts, node, above)):
                    for name, (important, hides, place) in values.items():
                        rank = (important, False, weight, place)
                        if name not in best or rank > best[name][0]:
                            best[name] = rank, hides
        return tuple(best[n][1] if n in best else None for n in ("display", "visibility"))
