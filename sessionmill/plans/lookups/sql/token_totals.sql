-- uses: tokens_per_user
SELECT coalesce(sum(COLUMNS(* EXCLUDE (user_name))), 0)::BIGINT FROM tokens_per_user
