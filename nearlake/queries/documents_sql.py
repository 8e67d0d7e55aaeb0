"""DuckDB reference queries used by the tests to verify the document jobs."""

from nearlake.functions.text import WHITE_SPACE
from nearlake.queries.vectors_sql import IS_VALID_VECTOR


def _normalized(text_expr: str) -> str:
    return f"trim(regexp_replace(coalesce({text_expr}, ''), '{WHITE_SPACE}+', ' ', 'g'), ' ')"


def _cleaned(table: str) -> str:
    return rf"""
        SELECT * EXCLUDE (title, text, url),
            {_normalized("title")} AS title,
            left(whole, 1600) AS text,
            url IS NULL AS null_url,
            coalesce(url, 'None') AS url,
            length(whole) >= 80 AND {_normalized("title")} != '' AS qualifies
        FROM (
            SELECT *,
                list_filter(
                    list_transform(
                        regexp_split_to_array(text, '\n{WHITE_SPACE}*\n'),
                        lambda p: {_normalized("p")}
                    ),
                    lambda p: length(p) >= 80
                )[1] AS paragraph,
                coalesce(paragraph, {_normalized("text")}) AS whole
            FROM {table}
        )"""


_ARTICLES = f"""
    SELECT *, try_cast(
        regexp_extract(id, '^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$', 1) AS BIGINT
    ) AS page_id
    FROM ({_cleaned("articles")})"""

LEAD_PARAGRAPHS = f"""
    SELECT source_order, title, text AS lead_text, paragraph IS NULL AS fallback,
        length(whole) > 1600 AS was_cut
    FROM ({_cleaned("articles")})"""

ARTICLE_INGESTION_AUDIT = f"""
    SELECT *, articles / sum(articles) OVER (PARTITION BY edition) AS share
    FROM (
        SELECT edition,
            CASE
                WHEN text = '' THEN 'no_text'
                WHEN length(text) < 80 THEN 'short_text'
                WHEN title = '' THEN 'no_title'
                WHEN page_id IS NULL THEN 'bad_id'
                ELSE 'kept'
            END AS verdict,
            count(*) AS articles,
            count(DISTINCT page_id) AS pages,
            count(*) FILTER (null_url) AS null_urls
        FROM ({_ARTICLES})
        GROUP BY ALL
    )"""

NUMBERED_ARTICLES = f"""
    SELECT row_number() OVER (ORDER BY source_order) - 1 AS doc_id,
        page_id, title, text, url, source_order, edition
    FROM ({_ARTICLES})
    WHERE qualifies AND page_id IS NOT NULL"""

DOCUMENT_TABLE = f"SELECT doc_id, page_id, title, text, url FROM ({NUMBERED_ARTICLES})"

FIRST_DOCUMENTS = f"""
    {DOCUMENT_TABLE}
    WHERE doc_id < (SELECT greatest(1, least(100000, count(*) // 2)) FROM articles)"""

PLAIN_DOCUMENTS = f"""
    SELECT doc_id, title, text
    FROM ({_cleaned("(SELECT doc_id, source AS title, text, '' AS url FROM documents)")})
    WHERE qualifies"""

PAGE_STATES = f"""
    SELECT page_id, change_id, changed_at,
        CASE WHEN change_type = 'delete' THEN 'deleted' WHEN qualifies THEN 'live'
            ELSE 'rejected' END AS status,
        if(status = 'live', title, NULL) AS title,
        if(status = 'live', text, NULL) AS text,
        if(status = 'live', url, NULL) AS url
    FROM ({_cleaned("article_changes")})
    WHERE page_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY changed_at DESC, change_id DESC) = 1"""

MERGED_DOCUMENTS = f"""
    WITH pages AS ({PAGE_STATES})
    SELECT d.doc_id, d.page_id,
        coalesce(p.title, d.title) AS title,
        coalesce(p.text, d.text) AS text,
        coalesce(p.url, d.url) AS url,
        if(p.title != d.title OR p.text != d.text OR p.url != d.url, 'updated', 'kept') AS outcome
    FROM live_documents d LEFT JOIN pages p USING (page_id)
    WHERE coalesce(p.status, 'live') = 'live'
    UNION ALL
    SELECT (SELECT coalesce(max(doc_id), -1) FROM live_documents)
            + row_number() OVER (ORDER BY page_id),
        page_id, title, text, url, 'inserted'
    FROM pages ANTI JOIN live_documents USING (page_id)
    WHERE status = 'live'"""

OPENED_DOCUMENTS = """
    SELECT DISTINCT request_id, doc_id, page_id, title, text, url
    FROM search_requests JOIN live_documents ON opened_doc_id = doc_id"""

STAGE_MISMATCHES = f"""
    SELECT * FROM (
        SELECT doc_id,
            CASE
                WHEN v.doc_id IS NULL THEN 'no_vector'
                WHEN d.doc_id IS NULL THEN 'no_document'
                WHEN NOT {IS_VALID_VECTOR} THEN 'unusable_vector'
            END AS problem,
            page_id,
            edition,
            (SELECT count(*) FROM live_documents) AS document_rows,
            (SELECT count(*) FROM doc_vectors) AS vector_rows
        FROM live_documents d FULL JOIN doc_vectors v USING (doc_id)
    )
    WHERE problem IS NOT NULL"""
