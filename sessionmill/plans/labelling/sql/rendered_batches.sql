-- uses: prepare_prompts
FROM prepare_prompts
