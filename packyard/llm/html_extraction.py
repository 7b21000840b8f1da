"""Extract the main text of web pages by classifying their blocks with a bidirectional LSTM.

A page is a sequence of leaf text blocks. Each block is encoded as a feature vector of its tag path,
its hashed words and a few layout features. The model reads the whole sequence in both directions,
so short lines are classified in context. It is trained on a bounded sample and broadcast, so
inference runs within each partition, without a shuffle.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from packyard.llm.html_blocks import (
    CONTENT_MASK,
    BOILERPLATE_MASK,
    PATH_TOKENS,
    Block,
    Page,
    parse_page,
)
from packyard.llm.lstm import BiLstm
from packyard.llm.page_layouts import generate_random_page
from packyard.llm.sampling import hash_sample
from packyard.llm.tasks import Columns, map_texts, broadcast_model
from packyard.llm.texts import WHITE_SPACE, Texts, Words, lengths_to_offsets

WORD_BUCKETS = 32

# Larger pages are still extracted, but are excluded from the training sample to bound its size.
TRAINING_PAGE_BYTES = 262_144

_PATH_BYTES = math.ceil(len(PATH_TOKENS) / 8)
_NUM_LAYOUT_FEATURES = 15
_MIN_WORDS = 500


def fit_block_labeller(
    pages: DataFrame, sample_size: int = 200, layouts: int = 2_000, epochs: int = 6
) -> BiLstm:
    """Train the block labeller on at most `sample_size` unlabelled pages.

    Sampled pages with unambiguous article markup provide weak labels for the corpus's templates.
    `layouts` synthetic pages, filled with words from the sample, cover other templates.
    """
    size_limited_html = when(
        octet_length("html") <= TRAINING_PAGE_BYTES, col("html").cast("string")
    )
    sample = hash_sample(
        pages.select("page_id", size_limited_html.alias("html")), "page_id", sample_size
    )
    parsed_pages = [
        parse_page(html)
        for html in sorted({row.html or "" for row in sample.collect()})
    ]

    words = [
        word
        for page in parsed_pages
        for block in page.blocks
        for word in block.text.split()
    ]
    words += ["text"] * (_MIN_WORDS - len(words))
    examples = [
        (page, labels) for page in parsed_pages if (labels := labels_from_markup(page))
    ]
    examples += [generate_random_page(words, seed) for seed in range(layouts)]

    features = build_block_features([page for page, _ in examples])
    model = BiLstm(features[0].shape[1])
    model.fit(features, [np.array(labels) for _, labels in examples], epochs)
    return model


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Extract the main text from each page's full `html`.

    Returns `page_id`, `url`, `text` and `n_chars`, the text's length in code points. The text is
    the article's blocks in document order, joined by a single space, with character references
    decoded and each block's whitespace collapsed and trimmed. Scripts, styles and other content
    that a browser does not render as text are always excluded.

    Null or empty HTML, or a page without an article, gives an empty string. Malformed markup is
    parsed on a best-effort basis. Every row gets a result, including duplicates and rows with a
    null id or url. Other columns are ignored, and empty input gives empty output.
    """
    labeller_broadcast = broadcast_model(pages.sparkSession, labeller)

    def extract_batch(html: Texts) -> Columns:
        texts = predict_main_texts(
            list(map(parse_page, html)), labeller_broadcast.value
        )
        return texts, list(map(len, texts))

    return map_texts(
        pages, extract_batch, "text string, n_chars long", ["page_id", "url"], "html"
    )


def predict_main_texts(pages: Sequence[Page], labeller: BiLstm) -> list[str]:
    """Return the joined text of the blocks classified as main content, for each page."""
    return [
        " ".join(
            block.text
            for block, probability in zip(page.blocks, probabilities)
            if probability >= 0.5
        )
        for page, probabilities in zip(
            pages, labeller.predict(build_block_features(pages))
        )
    ]


def labels_from_markup(page: Page) -> list[bool] | None:
    """Label each block by whether it is inside the page's `article` and outside boilerplate.

    Returns None unless exactly one `article` has such blocks. A headline counts as content even
    inside the article's own header.
    """

    def find_enclosing_article(block: Block) -> object:
        element = block.element
        while element and element.tag != "article":
            element = element.parent
        path_mask = (
            element.path if element and block.element.tag == "h1" else block.path
        )
        return None if path_mask & BOILERPLATE_MASK else element

    articles = list(map(find_enclosing_article, page.blocks))
    return (
        [article is not None for article in articles]
        if len(set(articles) - {None}) == 1
        else None
    )


def build_block_features(pages: Sequence[Page]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block.

    Each row concatenates tag-path bits, hashed term frequencies and layout features.
    """
    blocks = [block for page in pages for block in page.blocks]
    path_bytes = b"".join(
        token_mask.to_bytes(_PATH_BYTES, "little")
        for block in blocks
        for token_mask in (
            block.path,
            block.element.own,
            (block.element.named or block.element).own,
        )
    )
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8)).reshape(
        -1, 3 * 8 * _PATH_BYTES
    )

    words = Words(Texts.of([block.text for block in blocks]), WHITE_SPACE)
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    # Shrink the frequencies towards zero for short blocks, whose few words carry little signal.
    term_frequencies = counts / (words.counts[:, None] + 10)

    layout_features = np.array(
        [row for page in pages for row in _compute_layout_features(page)]
    ).reshape(-1, _NUM_LAYOUT_FEATURES)
    features = np.concatenate(
        [path_bits, term_frequencies, layout_features], axis=1, dtype=np.float32
    )
    return np.split(
        features, lengths_to_offsets([len(page.blocks) for page in pages])[1:-1]
    )


def _compute_layout_features(page: Page) -> list[tuple[float, ...]]:
    """Return size and position features for each block, scaled to roughly [0, 1]."""
    total_chars = sum(len(block.text) for block in page.blocks)
    has_content_markup = any(
        block.path & CONTENT_MASK and not block.path & BOILERPLATE_MASK
        for block in page.blocks
    )
    has_headline = any(block.element.has_headline for block in page.blocks)
    rows, previous_depth = [], 0
    for block in page.blocks:
        element = block.element
        boilerplate = block.element.furniture
        parent = element.parent.block if element.parent else element
        grandparent = parent.parent.block if parent.parent else parent
        num_opened = element.depth - previous_depth + block.closed
        previous_depth = element.depth
        rows.append(
            (
                math.log(min(len(block.text), 2_000)) / 4 - 1,
                block.link_share,
                page.title.startswith(block.text[:40]),
                min(block.closed, 4) / 2,
                min(num_opened, 4) / 2,
                block.closed == num_opened == 1,
                parent.tag in ("body", "html", ""),
                parent.characters / total_chars,
                grandparent.characters / total_chars,
                boilerplate is not None,
                boilerplate.characters / total_chars if boilerplate else 0,
                boilerplate.has_headline if boilerplate else 0,
                has_headline,
                has_headline * min(element.levels_to_headline, 4) / 2,
                has_content_markup,
            )
        )
    return rows
