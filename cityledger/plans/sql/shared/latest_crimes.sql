SELECT c.*, t.ts AS updated_ts
FROM chicago_crimes c LEFT JOIN times t ON t.text = c.updated_on
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t.ts DESC NULLS LAST, updated_on DESC NULLS LAST) = 1
