"""Find benchmark items inside documents, also with a few edits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmetrics import tables
from reelmetrics.llm.common import id_and_text, keep_rows, map_batches

ERROR_SHARE = 0.05
BLOCK_CHARS = 8_000_000


def normalized(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def error_budget(length: int, share: float = ERROR_SHARE) -> int:
    return int(length * share)


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """`errors` + 1 pieces that make up `item`, as (place, piece). An occurrence with at most
    `errors` edits leaves one of them whole."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


class EditSearch:
    """Myers' bit-parallel search for one pattern: each text character updates the whole column
    of edit distances with a few operations on integers as long as the pattern."""

    def __init__(self, pattern: str):
        self._length, self._full = len(pattern), (1 << len(pattern)) - 1
        self._at: dict[str, int] = {}
        for i, c in enumerate(pattern):
            self._at[c] = self._at.get(c, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """(distance, end) of the part of `text` closest to the pattern; the first on ties."""
        full, top = self._full, 1 << self._length - 1
        plus, minus, distance = full, 0, self._length
        best = (distance, 0)
        for end, c in enumerate(text, 1):
            same = self._at.get(c, 0)
            diagonal = (((same & plus) + plus) ^ plus) | same | minus
            up = minus | (~(diagonal | plus) & full)
            down = plus & diagonal
            if up & top:
                distance += 1
            elif down & top:
                distance -= 1
            up, down = up << 1 & full, down << 1 & full  # a match may start anywhere
            plus = down | (~(diagonal | up) & full)
            minus = up & diagonal
            if distance < best[0]:
                best = (distance, end)
        return best


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self._items = [(item_id, text, error_budget(len(text), share)) for item_id, text in items]
        self._searches: dict[int, EditSearch] = {}
        by_piece: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self._items):
            for place, piece in pieces(text, errors):
                by_piece.setdefault(piece, []).append((number, place))
        self._automaton = ahocorasick.Automaton()
        for piece, places in by_piece.items():
            self._automaton.add_word(piece, (len(piece), places))
        self._automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, errors, start, end) of the best occurrence of each item, in characters of
        the normalized text."""
        regions: dict[int, list[tuple[int, int]]] = {}
        for last, (length, places) in self._automaton.iter(text):
            for number, place in places:
                _, item, errors = self._items[number]
                begin = last + 1 - length - place - errors
                found = regions.setdefault(number, [])
                # Hits come in text order; regions that overlap are searched as one.
                if found and begin <= found[-1][1]:
                    found[-1] = (min(found[-1][0], begin),
                                 max(found[-1][1], begin + len(item) + 2 * errors))
                else:
                    found.append((begin, begin + len(item) + 2 * errors))
        for number, found in regions.items():
            item_id, item, errors = self._items[number]
            best = None
            for begin, end in found:
                begin = max(begin, 0)
                if text.startswith(item, begin + errors):
                    distance, stop = 0, errors + len(item)
                else:
                    search = self._searches.setdefault(number, EditSearch(item))
                    distance, stop = search.best(text[begin:end])
                if distance <= errors and (best is None or distance < best[0]):
                    best = (distance, max(begin + stop - len(item), 0), begin + stop)
            if best:
                yield item_id, *best


def _blocks(items: DataFrame, most: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most `most` characters, or one longer item."""
    block, size = [], 0
    for row in items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        text = normalized(row.text or "")
        if row.item_id is None or not text:
            continue
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append((row.item_id, text))
        size += len(text)
    if block:
        yield block


_matchers: dict[int, Matcher] = {}


def _finder(block: list[tuple[int, str]], share: float) -> Callable[[str], Iterator]:
    """Matcher.find for use in tasks; each worker builds the matcher once."""
    key = hash((tuple(block), share))

    def find(text: str) -> Iterator:
        if key not in _matchers:
            _matchers.clear()
            _matchers[key] = Matcher(block, share)
        return _matchers[key].find(normalized(text))

    return find


def find_items(docs: DataFrame, items: DataFrame, share: float = ERROR_SHARE,
               id_col: str = "doc_id", text_col: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every (document, benchmark item) for which the document holds the item with at most
    `share` of its length in edits: doc_id, item_id, errors, and the place in the normalized
    text (match_start, match_end).

    `items` has item_id and text. It is the query set: blocks of at most `block_chars` characters
    are sent to all documents one after another. Letter case and the amount of white space do not
    count. Items without an id or text match nothing, nor do null and empty texts; a repeated item
    id is matched in each of its texts; repeated documents are reported each.
    """
    docs = id_and_text(docs, id_col, text_col)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, "
              "errors int, match_start bigint, match_end bigint")

    def searched(block: list[tuple[int, str]]) -> DataFrame:
        find = _finder(block, share)

        def search(batch: pa.RecordBatch) -> dict:
            found = [(row, *match) for row, text in enumerate(batch.column("text").to_pylist())
                     for match in find(text)]
            rows, item_ids, errors, starts, ends = zip(*found) if found else ((),) * 5
            return {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "item_id": item_ids, "errors": errors, "match_start": starts,
                    "match_end": ends}

        return map_batches(docs, schema, search)

    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, block_chars):
        result = result.unionByName(searched(block))
    return result


def without_items(docs: DataFrame, items: DataFrame, share: float = ERROR_SHARE,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of `docs`, with all columns, whose text holds none of the items (see find_items)."""
    for block in _blocks(items, block_chars):
        find = _finder(block, share)
        docs = keep_rows(docs, lambda batch, find=find: [
            next(find(t or ""), None) is None
            for t in batch.column(batch.schema.get_field_index("text")).to_pylist()])
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the edits between them."""
    return find_items(tables.load(spark, sf_dir, "documents"),
                      tables.load(spark, sf_dir, "benchmark"))
