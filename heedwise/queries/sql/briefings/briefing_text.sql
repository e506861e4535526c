SELECT market,
    array_to_string(
        [
            'Market: ' || market_name, 'Period: ' || period, '', 'Overall metrics:',
            '  Total suggestions analyzed: ' || total_suggestions,
            replace(printf('  Acceptance rate: %.1f percent', acceptance_rate * 100), '.0', ''),
            replace(printf('  Dismissal rate: %.1f percent', dismissal_rate * 100), '.0', ''),
            replace(printf('  No-action rate: %.1f percent', no_action_rate * 100), '.0', ''),
            '  Total use cases analyzed: ' || total_ucs, '',
            if(
                len(flagged) = 0, 'No use cases flagged for review this period.',
                printf('Use cases flagged for review (%d):', len(flagged))
            )
        ] || [
            printf(
                '  - %s / %s: %s rate %s percent (n=%d)%s', item.brand, item.usecase, item.metric,
                replace(printf('%.1f', item.value * 100), '.0', ''), item.suggestions,
                if(item.suggestions < 50, '  [LOW VOLUME — apply caveat]', '')
            )
            FOR item IN flagged
        ] || if(len(strong) = 0, [], [
            '',
            'Strong-performing use cases (' || len(strong)
                || ') — sufficient volume, acceptance 70 percent or above, friction within thresholds:'
        ]) || [
            printf(
                '  - %s / %s: acceptance %s percent (n=%d)  [%s]', item.brand, item.usecase,
                replace(printf('%.1f', item.acceptance * 100), '.0', ''), item.suggestions, upper(item.tier)
            )
            FOR item IN strong
        ],
        chr(10)
    ) AS briefing
FROM (${briefing_context})
