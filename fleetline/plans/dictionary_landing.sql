SELECT run_date, dictionary, strftime(run_date, '%Y%m%d') || '_dictionary_' || dictionary || '.json' AS file_name, doc
FROM dictionary_docs
QUALIFY row_number() OVER (PARTITION BY run_date, dictionary ORDER BY fetched_at DESC, doc_id DESC) = 1
