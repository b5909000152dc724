-- uses: answer_list
FROM answer_list ORDER BY output_tokens DESC, insert_no LIMIT 20
