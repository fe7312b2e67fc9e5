-- Caller type codes and the labels under which they are reported.
FROM (
    VALUES
        ('ph', 'pharmacy'), ('pharmacist', 'pharmacy'), ('rx', 'pharmacy'), ('mm', 'member'),
        ('pb', 'platinum broker'), ('pv', 'provider'), ('en', 'enrollee'),
        ('ms', 'manager/supervisor'), ('ba', 'administrator'), ('na', 'unknown/other'),
        ('ep', 'employee'), ('rp', 'representative'), ('nm', 'notamember'),
        ('fc', 'facility/ancillary'), ('hs', 'hospital')
) AS caller_types (code, label)
