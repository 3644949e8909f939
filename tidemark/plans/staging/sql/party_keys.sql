SELECT partyidentifier AS identifier, skpartyidentifier AS fkpartyidentifier
FROM party
WHERE sourcesystemidentifier IN (3, 4, 5)
