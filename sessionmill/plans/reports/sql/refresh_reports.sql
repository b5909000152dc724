-- uses: overview, daily_activity, project_activity, model_usage, tool_usage, hourly_activity
-- uses: tokens_per_turn, longest_sessions, top_sessions_by_tokens, first_questions, slowest_turns
-- uses: turn_duration_by_project, weekly_tokens, pr_links, session_summaries, git_branches
-- uses: client_versions, cache_hit_ratio, shell_commands, files_touched, search_patterns
-- uses: subagent_usage, prompt_history
SELECT 'overview' AS report, count(*) AS row_count FROM overview
UNION ALL SELECT 'daily_activity', count(*) FROM daily_activity
UNION ALL SELECT 'project_activity', count(*) FROM project_activity
UNION ALL SELECT 'model_usage', count(*) FROM model_usage
UNION ALL SELECT 'tool_usage', count(*) FROM tool_usage
UNION ALL SELECT 'hourly_activity', count(*) FROM hourly_activity
UNION ALL SELECT 'tokens_per_turn', count(*) FROM tokens_per_turn
UNION ALL SELECT 'longest_sessions', count(*) FROM longest_sessions
UNION ALL SELECT 'top_sessions_by_tokens', count(*) FROM top_sessions_by_tokens
UNION ALL SELECT 'first_questions', count(*) FROM first_questions
UNION ALL SELECT 'slowest_turns', count(*) FROM slowest_turns
UNION ALL SELECT 'turn_duration_by_project', count(*) FROM turn_duration_by_project
UNION ALL SELECT 'weekly_tokens', count(*) FROM weekly_tokens
UNION ALL SELECT 'pr_links', count(*) FROM pr_links
UNION ALL SELECT 'session_summaries', count(*) FROM session_summaries
UNION ALL SELECT 'git_branches', count(*) FROM git_branches
UNION ALL SELECT 'client_versions', count(*) FROM client_versions
UNION ALL SELECT 'cache_hit_ratio', count(*) FROM cache_hit_ratio
UNION ALL SELECT 'shell_commands', count(*) FROM shell_commands
UNION ALL SELECT 'files_touched', count(*) FROM files_touched
UNION ALL SELECT 'search_patterns', count(*) FROM search_patterns
UNION ALL SELECT 'subagent_usage', count(*) FROM subagent_usage
UNION ALL SELECT 'prompt_history', count(*) FROM prompt_history
