-- uses: time_texts
-- The UTC instant that each time text means.
WITH parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d(?:\.\d+)?))?)?'
            || '(?:Z|([+-])(\d\d):?(\d\d)?)?)?)?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS p
    FROM time_texts
)
SELECT text,
       try_cast(format('{}-{}-{} {}:{}:{}', p.y, if(p.mo = '', '01', p.mo), if(p.d = '', '01', p.d),
                       if(p.h = '', '00', p.h), if(p.mi = '', '00', p.mi), if(p.s = '', '00', p.s)) AS TIMESTAMP)
       - to_minutes(if(p.sign = '-', -1, 1) * (('0' || p.oh)::INT * 60 + ('0' || p.om)::INT)) AS instant
FROM parts
