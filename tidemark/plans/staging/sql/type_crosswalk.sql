SELECT sourcecode, domainreferencecode
FROM code_lists
WHERE list_name = 'code_xref' AND domainname = 'OrganisationTypeCode' AND sourcesystemname = 'CCnB'
