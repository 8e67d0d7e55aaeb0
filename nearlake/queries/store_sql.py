"""Reference DuckDB SQL for the file store jobs, used to compute expected results in tests."""


def _json_number(value: str) -> str:
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), ({value})::DOUBLE, NULL)"


def _json_integer(value: str) -> str:
    return f"if({_json_number(value)} % 1 = 0, {_json_number(value)}::BIGINT, NULL)"


def _json_string(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def _flatten_json(value: str) -> str:
    """Build SQL that flattens JSON to sorted (path, value) pairs, ignoring formatting."""
    return f"""(
        SELECT list((fullkey, coalesce(({_json_number("atom")} + 0)::VARCHAR, atom::VARCHAR, type))
            ORDER BY fullkey)
        FROM json_tree({value})
    )"""


STORE_VIEWS = f"""
    WITH files AS MATERIALIZED (
        SELECT file_path, modified_at,
            split_part(file_path, '/', 1) AS site,
            split_part(file_path, '/', 2) AS release_name,
            site || '/' || release_name || '/' AS home,
            file_path[length(home) + 1:] AS relative_path,
            octet_length(payload) AS size,
            sha256(payload) AS sha256,
            try_cast(try(decode(payload)) AS JSON) AS body
        FROM store_objects
    ), packages AS MATERIALIZED (
        SELECT file_path AS manifest_path, file_path[:-14] AS folder, site, home, modified_at, body,
            row_number() OVER (PARTITION BY site ORDER BY string_split(file_path, '/')) = 1
                AS chosen,
            if(json_type(body, '$.postings.files') = 'ARRAY', body -> '$.postings.files[*]', NULL)
                AS postings
        FROM files
        WHERE file_path LIKE '%/manifest.json'
            AND {_json_number("body -> 'format-version'")} = 1
            AND json_exists(body, '$."package-uuid"')
    ), entries AS (
        SELECT manifest_path, folder,
            {_json_string("entry -> 'path'")} AS path,
            {_json_integer("entry -> 'size'")} AS listed_size,
            {_json_string("entry -> 'sha256'")} AS listed_sha256
        FROM (
            SELECT *, unnest(list_concat(
                [body -> '$.hierarchy.roots', body -> '$.hierarchy.centroids'], postings
            )) AS entry
            FROM packages
        )
    ), listed AS (
        SELECT manifest_path, path, size, sha256, modified_at,
            bool_and(coalesce(size = listed_size AND sha256 = listed_sha256, false)) AS intact
        FROM entries LEFT JOIN files ON file_path = folder || path
        GROUP BY ALL
    )"""

FILE_DIGESTS = (
    f"{STORE_VIEWS} SELECT site, release_name, relative_path, size, sha256 FROM files"
)

RELEASE_SIZES = f"""
    {STORE_VIEWS}
    SELECT site, release_name, count(*) AS files, sum(size)::BIGINT AS bytes,
        sum(if(relative_path LIKE 'index/%', size, 0))::BIGINT AS index_bytes,
        max(file_path) FILTER (relative_path = 'index/manifest.json') AS manifest_path
    FROM files
    GROUP BY ALL"""

RELEASE_DIFFERENCES = f"""
    {STORE_VIEWS}, releases AS (
        SELECT *,
            lag(release_name) OVER (PARTITION BY site ORDER BY release_name) AS previous_release
        FROM (SELECT DISTINCT site, release_name FROM files)
    ), inherited AS (
        SELECT r.site, r.release_name, relative_path, sha256 AS earlier
        FROM releases r JOIN files f ON f.site = r.site AND f.release_name = previous_release
    )
    SELECT site, release_name, previous_release,
        count(*) FILTER (earlier IS NULL) AS added,
        count(*) FILTER (sha256 IS NULL) AS removed,
        count(*) FILTER (sha256 != earlier) AS changed,
        count(*) FILTER (sha256 = earlier) AS unchanged,
        coalesce(sum(size) FILTER (sha256 IS DISTINCT FROM earlier), 0)::BIGINT AS upload_bytes
    FROM files
    FULL JOIN inherited USING (site, release_name, relative_path)
    JOIN releases USING (site, release_name)
    GROUP BY ALL"""

RELEASE_COMPATIBILITY = f"""
    {STORE_VIEWS}, releases AS (
        SELECT site, release_name, home,
            any_value(body) FILTER (relative_path = 'source-manifest.json') AS s,
            any_value(body) FILTER (relative_path = 'model.json') AS m
        FROM files
        GROUP BY ALL
    ), checks AS (
        SELECT r.site, r.release_name,
            coalesce(
                d.size = {_json_number("s -> '$.object.size'")}
                AND d.sha256 = {_json_string("s -> '$.object.sha256'")}, false
            ) AS documents_ok,
            coalesce({_flatten_json("m")} = {_flatten_json("s -> 'embedding'")}, false) AS model_ok,
            coalesce(w.sha256 = {_json_string("m -> 'onnx-sha256'")}, false) AS weights_ok,
            coalesce(
                {_json_number("p.body -> '$.index.ntotal'")} = {_json_number("s -> 'rows'")}
                AND {_json_number("p.body -> '$.index.dimension'")}
                    = {_json_number("s -> '$.embedding.dimension'")}
                AND {_flatten_json("p.body -> 'index' -> 'source-key-fields'")}
                    = {_flatten_json("json_array(s -> 'key')")}, false
            ) AS index_ok
        FROM releases r
        LEFT JOIN files d ON d.file_path = r.home || {_json_string("s -> '$.object.path'")}
        LEFT JOIN files w
            ON w.file_path = r.home || 'models/encoder/' || {_json_string("m -> 'onnx-file'")}
        LEFT JOIN packages p ON manifest_path = r.home || 'index/manifest.json'
    )
    SELECT *, documents_ok AND model_ok AND weights_ok AND index_ok AS compatible FROM checks"""

PACKAGE_CATALOG = f"""
    {STORE_VIEWS}
    SELECT manifest_path, site,
        {_json_string("body -> 'package-uuid'")} AS package_uuid,
        {_json_string("body -> '$.index.metric'")} AS metric,
        {_json_integer("body -> '$.index.nlist'")} AS nlist,
        {_json_integer("body -> '$.index.ntotal'")} AS ntotal,
        chosen
    FROM packages"""

_STORE_CHECK_VIEWS = f"""
    {STORE_VIEWS}, checks AS (
        SELECT manifest_path, site, chosen, check_name, coalesce(CASE check_name
            WHEN 'metric' THEN {_json_string("stored")} = 'cosine'
            WHEN 'posting-encoding' THEN {_json_string("stored")} = 'lvq8'
            WHEN 'dimension' THEN {_json_number("stored")} = 384
            WHEN 'nlist' THEN {_json_number("stored")} = 4096
            WHEN 'ntotal' THEN {_json_number("stored")} = {_json_number("source -> 'rows'")}
            WHEN 'source-key-fields' THEN stored::VARCHAR IN (
                '[{{"name":"doc_id","type":"long"}}]', '[{{"type":"long","name":"doc_id"}}]'
            )
            ELSE json_type(settings) = 'OBJECT' AND list_has_all(known, json_keys(settings))
        END, false) AS passed
        FROM (
            SELECT *, settings -> check_name AS stored
            FROM (
                SELECT manifest_path, p.site, chosen,
                    p.body -> 'index' AS settings,
                    s.body AS source,
                    ['metric', 'posting-encoding', 'dimension', 'nlist', 'ntotal',
                        'source-key-fields'] AS known,
                    unnest(list_append(known, 'no-other-fields')) AS check_name
                FROM packages p LEFT JOIN files s ON s.file_path = p.home || 'source-manifest.json'
            )
        )
    )"""

SETTINGS_CHECKS = (
    f"{_STORE_CHECK_VIEWS} SELECT manifest_path, check_name, passed FROM checks"
)

REUSE_DECISIONS = f"""
    {_STORE_CHECK_VIEWS}
    SELECT site, manifest_path,
        CASE WHEN manifest_path IS NULL THEN 'build' WHEN bool_and(passed) THEN 'reuse'
            ELSE 'mismatch' END AS decision,
        coalesce(list(check_name ORDER BY check_name) FILTER (NOT passed), []) AS failed_checks
    FROM (SELECT DISTINCT site FROM files)
    LEFT JOIN (SELECT * FROM checks WHERE chosen) USING (site)
    GROUP BY site, manifest_path"""

PACKAGE_FILE_STATUS = f"""
    {STORE_VIEWS}, held AS (
        SELECT manifest_path, file_path[length(folder) + 1:] AS path, size AS stored_size
        FROM packages JOIN files USING (site)
        WHERE starts_with(file_path, folder)
    )
    SELECT manifest_path, path AS relative_path,
        CASE WHEN stored_size IS NULL THEN 'missing' WHEN intact IS NULL THEN 'unlisted'
            WHEN intact THEN 'ok' ELSE 'changed' END AS status,
        stored_size
    FROM listed FULL JOIN held USING (manifest_path, path)
    WHERE path NOT IN ('manifest.json', 'ivf_postings/manifest.json')"""

MANIFEST_LAYOUT = f"""
    {STORE_VIEWS}, layouts AS (
        SELECT manifest_path,
            {_json_integer("body -> '$.index.nlist'")} AS nlist,
            {_json_integer("body -> '$.index.ntotal'")} AS ntotal,
            {_json_integer("body -> 'hierarchy' -> 'root-count'")} AS roots,
            [{_json_integer("o")} FOR o IN json_extract(body, '$.hierarchy."cid-offsets"[*]')]
                AS offsets,
            list_transform(postings, lambda e: {{
                path: {_json_string("e -> 'path'")},
                bucket: {_json_integer("e -> 'cid-bucket'")},
                lowest: {_json_integer("e -> 'min-cid'")},
                highest: {_json_integer("e -> 'max-cid'")},
                held: {_json_integer("e -> 'rows'")},
                size: {_json_integer("e -> 'size'")}
            }}) AS parts
        FROM packages
    )
    SELECT manifest_path,
        coalesce(len(parts), 0) AS posting_files,
        coalesce(list_sum([e.held FOR e IN parts]), 0)::BIGINT AS listed_rows,
        coalesce(list_sum([e.size FOR e IN parts]), 0)::BIGINT AS listed_bytes,
        coalesce(
            len(offsets) = roots + 1 AND offsets[1] = 0 AND offsets[-1] = nlist
            AND offsets = list_sort(list_distinct(offsets)), false
        ) AS offsets_ok,
        coalesce(len(parts) = len([
            e FOR e IN parts
            IF e.bucket >= 0 AND offsets[e.bucket + 1] <= e.lowest AND e.lowest <= e.highest
                AND e.highest < offsets[e.bucket + 2]
        ]), false) AS ranges_ok,
        coalesce(listed_rows = ntotal, false) AS total_ok,
        coalesce(len(parts) = list_unique([e.path FOR e IN parts]), false) AS paths_ok
    FROM layouts"""

PUBLISHED_FILES = f"""
    {STORE_VIEWS}, copies AS (
        SELECT manifest_path, path AS relative_path, size, sha256 FROM listed
        UNION
        SELECT manifest_path, path, size, sha256
        FROM (
            SELECT *, unnest(['manifest.json', 'ivf_postings/manifest.json']) AS path FROM packages
        )
        JOIN files ON file_path = folder || path
    )
    SELECT * FROM copies
    SEMI JOIN (SELECT * FROM packages WHERE postings IS NOT NULL) USING (manifest_path)
    ANTI JOIN (SELECT * FROM listed WHERE size IS NULL) USING (manifest_path)"""
