SELECT unnest(types) AS event_type, event_code
FROM (VALUES
    (['Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In'], 'X3'),
    (['Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out'], 'X1'),
    (['Hook Loaded', 'Hook Empty'], 'AF'),
    (['Drop Loaded', 'Drop Empty'], 'CP'),
    (['Drop Unloading Begin'], 'X6'),
    (['Notification'], 'A9')) AS t(types, event_code)
