"""Layout-preserving extraction of visible text from HTML pages."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tricorne.llm.kernels.html_layout import render_text
from tricorne.llm.tasks import sliced_udf, to_valid_text


def extract_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with each page's visible text, in one pass without a shuffle. Supports streaming DataFrames.

    - Omitted optional tags are inferred and stray or incomplete markup is dropped, so malformed HTML never raises.
    - The head, scripts, comments and fallback content are excluded, as is anything hidden by the ``hidden`` attribute,
      ``display`` or ``visibility``, either inline or through a tag, class or id rule in the page's own style sheets.
    - Block elements get their own lines, with a blank line between paragraphs. Whitespace collapses outside ``pre``.
    - List items are prefixed with a dash or their number, letter or Roman numeral, and nested lists are indented.
    - Table cells are padded into columns, including spans. A cell of over 60 characters shifts only its own row.

    All visible text is kept, including menus and footers. A null or empty page yields an empty string. Pages are
    rendered in full regardless of length or nesting depth. Rows are processed independently, so duplicates are kept.
    """

    def visible_text(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [render_text(html_doc) for html_doc in html_docs.to_pylist()], pa.string()
        )

    return pages.withColumn(
        output, sliced_udf(visible_text, "STRING")(to_valid_text(html))
    )
