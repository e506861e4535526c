count(*) AS total_suggestions,
sum(is_adhered) / nullif(count(*), 0) AS adherence_rate,
sum(is_accepted) / nullif(sum(is_accepted + is_dismissed), 0) AS acceptance_rate,
sum(is_accepted) / nullif(count(*), 0) AS acceptance_rate_total,
sum(is_executed) / nullif(sum(is_accepted), 0) AS execution_rate,
sum(is_dismissed) / nullif(count(*), 0) AS dismissal_rate_total,
sum(is_dismissed) / nullif(sum(is_accepted + is_dismissed), 0) AS dismissal_rate,
sum(is_ignored) / nullif(count(*), 0) AS no_action_rate,
count(*) FILTER (is_ignored = 1) AS ignored_cnt,
count(*) FILTER (is_accepted = 1) AS accept_count,
count(*) FILTER (is_dismissed = 1) AS dismiss_count,
count(*) FILTER (is_executed = 1) AS exec_count,
sum(is_accepted) / nullif(sum(is_adhered), 0) AS adherence_due_to_acceptance,
sum(is_dismissed) / nullif(sum(is_adhered), 0) AS adherence_due_to_dismissal
