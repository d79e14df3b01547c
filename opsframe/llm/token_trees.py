"""Token counts of documents that stay right under edits.

The words of a document are cut into leaves of a few hundred characters, and a
segment tree holds the characters and tokens below each node. An edit encodes
only the leaves that it touches, and those next to it as context, and then
updates the sums above them. Leaves end where no token can span the gap, so the
counts equal those of encoding the whole new text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.token_records import ByteTokenizer, tokenizer
from opsframe.llm.words import batches_of

LEAF_CHARACTERS = 256
# (start, end, new text), in characters of the old text.
Edit = tuple[int, int, str]

# The address is looked for from its first character only, not from within a word.
PERSONAL = re.compile(r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<number>(?<!\d)\+?\d[\d ()-]{7,}\d)")


def mask_personal_data(text: str) -> list[Edit]:
    """Edits that put a mark in place of e-mail addresses and long numbers."""
    return [(m.start(), m.end(), f"<{m.lastgroup}>") for m in PERSONAL.finditer(text)]


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, and the leaves come last."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens
        self.first_leaf = len(tokens) // 2

    @classmethod
    def of_leaves(cls, leaves: Sequence[tuple[int, int]]) -> TokenTree:
        size = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for part in (0, 1):
            tree = [0] * size + [leaf[part] for leaf in leaves] + [0] * (size - len(leaves))
            for node in range(size - 1, 0, -1):
                tree[node] = tree[2 * node] + tree[2 * node + 1]
            sums.append(tree)
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position where it starts."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return node, start

    def replace(self, leaf: int, characters: int, tokens: int) -> None:
        """Give a leaf new sums, and update the nodes above it."""
        more, extra = characters - self.characters[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.characters[leaf] += more
            self.tokens[leaf] += extra
            leaf //= 2


def build_trees(texts: Sequence[str | None], coder: ByteTokenizer) -> list[TokenTree]:
    """Encode each text once and sum up its leaves."""
    width = 2 if coder.id_type == "<u2" else 4
    trees = []
    for words in coder.words(list(texts)):
        leaves, characters, tokens = [], 0, 0
        for word in words:
            characters += len(word)
            tokens += len(coder.memory[word]) // width
            if characters >= LEAF_CHARACTERS:
                leaves.append((characters, tokens))
                characters = tokens = 0
        if characters or not leaves:
            leaves.append((characters, tokens))
        trees.append(TokenTree.of_leaves(leaves))
    return trees


def apply_edits(text: str, tree: TokenTree, edits: Sequence[Edit], coder: ByteTokenizer) -> tuple[str, int]:
    """Update ``tree`` for edits in ascending order that do not overlap.

    Returns the new text and how many characters were encoded for it. The
    characters before and after an edit belong to its region, so the region's
    own ends stay gaps between tokens.
    """
    regions: list[list] = []                     # first and last leaf, start, end, edits
    for edit in edits:
        first, start = tree.leaf_at(max(0, edit[0] - 1))
        last, last_start = tree.leaf_at(min(max(0, len(text) - 1), edit[1]))
        end = last_start + tree.characters[last]
        if regions and first <= regions[-1][1]:
            regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(end, regions[-1][3])
            regions[-1][4].append(edit)
        else:
            regions.append([first, last, start, end, [edit]])
    parts, at, renewed = [], 0, []
    for first, last, start, end, inside in regions:
        piece, here = [], start
        for edit_start, edit_end, new in inside:
            piece += [text[here:edit_start], new]
            here = edit_end
        renewed.append("".join([*piece, text[here:end]]))
        parts += [text[at:start], renewed[-1]]
        at = end
    width = 2 if coder.id_type == "<u2" else 4
    for (first, last, *_), new, coded in zip(regions, renewed, coder.encode(renewed)):
        tree.replace(first, len(new), len(coded) // width)
        for leaf in range(first + 1, last + 1):
            tree.replace(leaf, 0, 0)
    return "".join([*parts, text[at:]]), sum(map(len, renewed))


def count_with_edits(docs: DataFrame, tokenizer_file: str,
                     edits_of: Callable[[str], list[Edit]] = mask_personal_data,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every document before and after its edits.

    Returns ``(id, n_tokens, n_edits, n_tokens_edited, encoded_again, token_sums)``.
    ``encoded_again`` counts the characters encoded for the edits, and
    ``token_sums`` is the tree after them. NULL and empty texts have no tokens.
    Texts without edits are encoded once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in batches_of(texts):
                rows = []
                trees = build_trees(texts[part], coder)
                for doc_id, text, tree in zip(batch.column(0)[part.start:part.stop].to_pylist(), texts[part], trees):
                    before, edits, again = tree.tokens[1], edits_of(text or ""), 0
                    if edits:
                        _, again = apply_edits(text or "", tree, edits, coder)
                    rows.append((doc_id, before, len(edits), tree.tokens[1], again, tree.tokens))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.list_(pa.int64())])],
                    ["id", "n_tokens", "n_edits", "n_tokens_edited", "encoded_again", "token_sums"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        count, "id long, n_tokens long, n_edits long, n_tokens_edited long, encoded_again long, token_sums array<long>")
