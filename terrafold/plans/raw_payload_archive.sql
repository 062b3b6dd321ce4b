SELECT DISTINCT form_uid, page_file, ordinal, payload FROM submissions
