-- Every refused reward request against every customer, kept if one typing slip explains it.
WITH customers AS (
    SELECT c.*, concat(numrun, upper(dvrun)) AS known
    FROM cliente c
    JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
), requests AS (
    SELECT DISTINCT id_solicitud, regexp_replace(upper(run_ingresado), '[-. ]', '', 'g') AS bare,
           substr(bare, 1, length(bare) - 1) AS digits, substr(bare, length(bare)) AS mark,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,10}') THEN digits::BIGINT END AS number
    FROM solicitud
    WHERE tipo = 'PREMIO'
), refused AS (
    SELECT id_solicitud, ltrim(bare, '0') AS typed
    FROM requests
    ANTI JOIN customers ON numrun = number AND upper(dvrun) = mark
), compared AS (
    SELECT *, list_filter(range(1, length(typed) + 2),
                          lambda i: substr(typed, i, 1) <> substr(known, i, 1))[1] AS place
    FROM refused, customers
    WHERE abs(length(typed) - length(known)) <= 1
), judged AS (
    SELECT id_solicitud, nro_cliente,
           CASE WHEN typed = known THEN 'none'
                WHEN length(typed) > length(known)
                    THEN if(substr(typed, place + 1) = substr(known, place), 'extra', NULL)
                WHEN length(typed) < length(known)
                    THEN if(substr(typed, place) = substr(known, place + 1), 'missing', NULL)
                WHEN substr(typed, place + 1) = substr(known, place + 1) THEN 'replaced'
                WHEN substr(typed, place + 1, 1) || substr(typed, place, 1)
                     || substr(typed, place + 2) = substr(known, place) THEN 'swapped' END AS slip
    FROM compared
)
SELECT *, count(*) OVER (PARTITION BY id_solicitud) AS candidates
FROM judged
WHERE slip IS NOT NULL
