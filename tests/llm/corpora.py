"""Synthetic texts and pure-Python reference implementations shared by the operator tests."""

import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "Two\x0bwords",
    "no\xa0break É 😂",
    "\0",
    "x" * 70,
    "a " * 3_000,
]


def generate_text(rng, num_words, vocabulary=100_000):
    """Return a list of random words, each 2 to 14 bytes long."""
    return [
        f"w{word_id}" * (1 + word_id % 2)
        for word_id in (rng.randrange(vocabulary) for _ in range(num_words))
    ]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
