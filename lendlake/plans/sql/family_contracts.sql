-- The families that serve only some contracts.
SELECT * FROM (VALUES
    ('delegate', ['0xd3c7a1e4baf80a425332f8a107f6bcff5f9c4166',
                  '0xe4e40f883a00b7a958408bfcdf342b0522a86071',
                  '0x83d2000939864f9f939890da58f12921e1eca14c']),
    ('delegator', ['0x650c8c59cbaef54d775bad2aa89f9752de788075',
                   '0x7c2473762fc302fc509e530dffb22435baa7e4b3',
                   '0xf207f4848206a8eea6b7b4d661b9110072034727'])
) AS served(family, contracts)
