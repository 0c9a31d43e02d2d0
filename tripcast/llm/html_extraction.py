"""Extract the main text of web pages. Tag paths are scored per page, so no shuffle is needed."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tripcast.llm.batches import convert_columns, sanitize_utf8
from tripcast.llm.kernels.page_blocks import parse_page
from tripcast.llm.kernels.tag_paths import select_content_blocks

# Minimum fraction of the page's top score that a tag path needs to count as content.
SCORE_SHARE = 0.5


def extract_main_text(
    pages: DataFrame, column: str = "html", min_score_ratio: float = SCORE_SHARE
) -> DataFrame:
    """Replace an HTML column with the ``text`` of its main content, removing boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Null pages, empty pages and pages without content produce
    empty text. There is no length or depth limit, and malformed HTML is parsed on a best-effort
    basis. Returns one row per input row, including duplicates, so empty input gives empty output.
    Other columns pass through unchanged, including nulls, but an existing ``text`` is overwritten.
    """

    def extract(htmls: pa.Array) -> list:
        content = (
            select_content_blocks(*parse_page(html or ""), min_score_ratio)
            for html in htmls.to_pylist()
        )
        return [["\n\n".join(block.text for block in blocks) for blocks in content]]

    sanitized_df = pages.withColumn(column, sanitize_utf8(column))
    return convert_columns(sanitized_df, [column], extract, "text string")
